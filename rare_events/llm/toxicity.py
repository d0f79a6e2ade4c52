"""Toxic documents, found through disguised spelling.

Words such as ``1d!ot``, ``i.d.i.o.t``, ``i d i o t`` or ``idiooot`` are read as
the output of a noisy channel: each sign may stand for itself, for the letter it
looks like, or for nothing (a separator or a repeat).  A Viterbi search over
these lattices finds the likeliest letters under a character model counted over
the whole corpus, many words at a time.  The model knows every run of five
letters that occurs, so a sign with two readings is decided by its word.  The restored text is then scored by its
most telling words, whose weights are learned from labelled documents.

The weights are learned on at most ``EXAMPLES`` labelled documents, taken by a
hash of their ids; half of them weigh words and half turn weights into
probabilities.  Everything else covers all documents and whole texts.

Defined results: null and empty texts get the score of a text without telling
words; without toxic and clean examples every score is 0.5.  Rows are scored one by
one, repeated ids included, and other columns play no part.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rare_events.functions.hashing import draw
from rare_events.llm import words
from rare_events.llm.quality import id_fold
from rare_events.llm.scratch import Scratch
from rare_events.workers import ship_package

EXAMPLES, REMEMBERED = 20_000, 200_000
#: Letters that signs are written for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "il", "|": "il", "+": "t"}
SEPARATORS = " .-_*"
EDGE = 26
#: Letters in a run: each is judged by the ones before it.
RUN = 5
RUNS, CONTEXTS = 27**RUN, 27 ** (RUN - 1)
_SIGNS = re.escape("".join(LOOKALIKES))
_FIRM = re.escape("".join(LOOKALIKES).replace("!", ""))
#: One letter at a time between separators, or a word that has a sign, a separator between letters, or a
#: letter three times in a row.  Quotes and brackets around a word and exclamation marks after it are not part of it.
DISGUISED = re.compile(
    rf"(?<![^\s\"'(\[{{<])(?:"
    rf"(?:[a-z{_SIGNS}][ .\-_*]){{2,}}[a-z{_SIGNS}](?![^\s.,;:?])"
    rf"|(?=[{_SIGNS}.\-_*]*[a-z])(?=[a-z.\-_*]*(?:[{_FIRM}]|!+[a-z{_FIRM}])|[a-z]+[.\-_*]+[a-z]|[a-z]*?([a-z])\1\1)"
    rf"[a-z{_SIGNS}.\-_*]*[a-z{_FIRM}](?![a-z0-9]))"
)
_PLAIN = words.LOWER.copy()
_PLAIN[[b for b in range(33, 127) if not chr(b).isalnum()]] = 32


def _channel() -> np.ndarray:
    """Log weight of each letter, and of nothing (last column), for each ASCII sign."""
    table = np.full((128, 27), -np.inf)
    for letter in range(26):
        table[97 + letter, letter] = 0.0
    for sign, letters in LOOKALIKES.items():
        table[ord(sign), [ord(x) - 97 for x in letters]] = -0.5
        table[ord(sign), EDGE] = -15.0
    table[[ord(c) for c in SEPARATORS], EDGE] = 0.0
    return table


CHANNEL = _channel()


def letter_runs(column: pa.Array) -> np.ndarray:
    """Number of the run that ends at each letter or word end; what lies before a word counts as edges."""
    data, offsets = words.utf8(column)
    lower = words.LOWER[data].astype(np.int32) - 97
    codes = np.insert(np.where((lower >= 0) & (lower < 26), lower, np.int32(EDGE)), offsets, EDGE)
    run, nearer = codes.copy(), None
    for j in range(1, RUN):
        before = np.full(len(codes), EDGE, np.int32)
        before[j:] = codes[:-j]
        if nearer is not None:
            before[nearer == EDGE] = EDGE
        run += before * np.int32(27**j)
        nearer = before
    return run[1:][(codes[1:] != EDGE) | (codes[:-1] != EDGE)]


class LetterModel:
    """Chances of a letter after up to four others, from counted runs; rare contexts lean on shorter ones."""

    def __init__(self, runs: np.ndarray, counts: np.ndarray):
        self.levels = []
        self.restored: dict[str, str] = {}  # what a task has decoded so far
        for size in range(1, RUN + 1):
            tables = []
            for names in (runs % 27**size, runs % 27**size // 27):
                known, place = np.unique(names, return_inverse=True)
                tables.append((known, np.bincount(place, counts, len(known))))
            self.levels.append(tables)

    def log_chance(self, context: np.ndarray, letter: np.ndarray) -> np.ndarray:
        chance, run = np.full(len(letter), 1 / 27), context * 27 + letter
        for size, tables in enumerate(self.levels, 1):
            seen = []
            for (known, counts), names in zip(tables, (run % 27**size, run % 27**size // 27)):
                if not len(known):
                    return np.log(chance)
                at = np.minimum(np.searchsorted(known, names), len(known) - 1)
                seen.append(np.where(known[at] == names, counts[at], 0.0))
            chance = (seen[0] + chance) / (seen[1] + 1)
        return np.log(chance)


def _best(score: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """Place of the highest score for each combination of keys, in their order."""
    order = np.lexsort((-score, *keys[::-1]))
    new = np.zeros(len(order), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[order[1:]] != key[order[:-1]]
    return order[new]


def restore(disguised: list[str], model: LetterModel) -> list[str]:
    """Likeliest letters behind each disguised word."""
    result = [""] * len(disguised)
    by_length: dict[int, list[int]] = {}
    for i, word in enumerate(disguised):
        by_length.setdefault(1 << (len(word) - 1).bit_length(), []).append(i)
    for length, members in by_length.items():
        most = max(1, min(4096, (1 << 20) // length))
        for start in range(0, len(members), most):
            group = members[start : start + most]
            # blanks after a shorter word stand for nothing
            codes = np.frombuffer("".join(disguised[i].ljust(length) for i in group).encode("ascii"), np.uint8).reshape(len(group), length)
            same = np.zeros((len(group), length + 1), bool)
            same[:, 1:length] = codes[:, 1:] == codes[:, :-1]
            repeated = same[:, :-1] & (same[:, 1:] | np.roll(same[:, :-1], 1, axis=1))
            word, context, score = np.arange(len(group)), np.full(len(group), CONTEXTS - 1), np.zeros(len(group))
            trail = []
            for t in range(length):
                weight = CHANNEL[codes[word, t]]
                # a sign that stands three times in a row may stand for nothing after the first time
                weight[repeated[word, t], EDGE] = -0.5
                came, letter = np.nonzero(weight > -np.inf)
                word, context, score = word[came], context[came], score[came] + weight[came, letter]
                written = np.flatnonzero(letter != EDGE)
                score[written] += model.log_chance(context[written], letter[written])
                context[written] = (context[written] * 27 + letter[written]) % CONTEXTS
                kept = _best(score, word, context)
                word, context, score = word[kept], context[kept], score[kept]
                trail.append((came[kept].astype(np.int32), letter[kept].astype(np.int8)))
            at = _best(score + model.log_chance(context, np.full(len(context), EDGE)), word)
            letters = np.full((len(group), length), 32, np.uint8)
            for t in range(length - 1, -1, -1):
                came, letter = trail[t][0][at], trail[t][1][at]
                letters[letter != EDGE, t] = 97 + letter[letter != EDGE]
                at = came
            for i, row in zip(group, letters):
                result[i] = row.tobytes().decode().replace(" ", "")
    return result


def restored_words(column: pa.Array, model: LetterModel) -> tuple[np.ndarray, np.ndarray]:
    """Names of the distinct words of each restored text, and each text's range."""
    texts = [t.lower() for t in pc.fill_null(column, "").to_pylist()]
    matches = [[(m.end(), m[0]) for m in DISGUISED.finditer(t)] for t in texts]
    found = {word for in_text in matches for _, word in in_text}
    clear = model.restored
    if len(clear) > REMEMBERED:
        clear.clear()
    found = sorted(found - clear.keys())
    clear.update(zip(found, restore(found, model)))
    # the disguised form stays beside the restored one, so that no plain word is lost
    for i, in_text in enumerate(matches):
        if in_text:
            starts = [0, *(end for end, _ in in_text)]
            pieces = [f"{texts[i][start:end]} {clear[word]}" for start, (end, word) in zip(starts, in_text)]
            texts[i] = "".join([*pieces, texts[i][starts[-1] :]])
    return words.distinct_runs(pa.array(texts, pa.large_string()), 1, _PLAIN)


def _strength(names: np.ndarray, ranges: np.ndarray, known: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Evidence of each text: the log of its words' summed odds, led by the most telling one."""
    odds = np.zeros(len(names))
    if len(known) and len(names):
        at = np.minimum(np.searchsorted(known, names), len(known) - 1)
        odds = np.where(known[at] == names, np.exp(weights[at]), 0.0)
    return np.log1p(words.segment_sums(odds, ranges))


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Intercept and slope by Newton's method with a light ridge."""
    design, beta = np.column_stack([np.ones(len(x)), x]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2), design.T @ (y - p) - 0.01 * beta)
        beta = beta + step
        if np.abs(step).max() < 1e-8:
            break
    return beta


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, folds: int = 3, held_out: int = 1, examples: int = EXAMPLES) -> DataFrame:
    """One row per document: ``doc_id, held_out, score, predicted``.

    ``docs`` has ``doc_id, text``; ``labels`` has ``doc_id, toxic``.  Labels of the
    held-out fold are never used.
    """
    ship_package(docs.sparkSession)
    scratch = Scratch(docs.sparkSession, "toxicity")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def count_runs(batches):
        total = np.zeros(RUNS, np.int64)
        for part in words.slices(batches, "text"):
            np.add.at(total, letter_runs(part.column("text")), 1)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["run", "n"])

    # as many rows as there are different runs of letters in the corpus
    counted = rows.mapInArrow(count_runs, "run long, n long").groupBy("run").agg(F.sum("n").alias("n")).toArrow()
    model = LetterModel(counted["run"].to_numpy(), counted["n"].to_numpy())

    chosen = labels.where(F.col("toxic").isin(0, 1) & (id_fold(F.col("doc_id"), folds) != held_out))
    chosen = chosen.select("doc_id", F.col("toxic").cast("int").alias("toxic"), draw(1, "toxicity", F.col("doc_id")).alias("order")).orderBy("order").limit(examples)

    def read_words(batches):
        for part in words.slices(batches, "text"):
            names, ranges = restored_words(part.column("text"), model)
            lists = pa.ListArray.from_arrays(pa.array(ranges.astype(np.int32)), pa.array(names.astype(np.int64)))
            yield pa.RecordBatch.from_arrays([part.column("toxic"), part.column("half"), lists], ["toxic", "half", "names"])

    half = (F.col("order") % 2 == 0).cast("int").alias("half")
    sample = scratch.keep(
        rows.join(F.broadcast(chosen), "doc_id").select("text", "toxic", half).mapInArrow(read_words, "toxic int, half int, names array<long>"), "examples"
    )
    seen = {(r.half, r.toxic): r.n for r in sample.groupBy("half", "toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    known, weights, beta = np.zeros(0, np.uint64), np.zeros(0), None
    if all(seen.get((h, t)) for h in (0, 1) for t in (0, 1)):
        toxic, clean = F.col("a") + 1, F.col("b") + 1
        # log odds less two standard errors: a word must be telling beyond chance
        weight = F.log(toxic / seen[0, 1]) - F.log(clean / seen[0, 0]) - 2 * F.sqrt(1 / toxic + 1 / clean)
        per_word = sample.where("half = 0").select("toxic", F.explode("names").alias("name")).groupBy("name")
        best = per_word.agg(F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b")).select("name", weight.alias("w")).where("w > 1")
        # no more words than the examples hold
        table = best.toPandas().sort_values("name")
        known, weights = table["name"].to_numpy(np.uint64), table["w"].to_numpy()

        def weigh(batches):
            for part in batches:
                lists = part.column("names")
                ranges = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))]).astype(np.int64)
                names = lists.flatten().to_numpy(zero_copy_only=False).astype(np.uint64)
                yield pa.RecordBatch.from_arrays([part.column("toxic"), pa.array(_strength(names, ranges, known, weights))], ["toxic", "x"])

        judged = sample.where("half = 1").select("toxic", "names").mapInArrow(weigh, "toxic int, x double").toPandas()
        beta = _logistic(judged["x"].to_numpy(), judged["toxic"].to_numpy())

    def score(batches):
        for part in words.slices(batches, "text"):
            values = np.full(part.num_rows, 0.5)
            if beta is not None:
                names, ranges = restored_words(part.column("text"), model)
                values = 1 / (1 + np.exp(-np.clip(beta[0] + beta[1] * _strength(names, ranges, known, weights), -30, 30)))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(values)], ["doc_id", "score"])

    return rows.mapInArrow(score, "doc_id long, score double").select(
        "doc_id", F.coalesce(id_fold(F.col("doc_id"), folds) == held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
