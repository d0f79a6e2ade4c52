"""Token counts under a byte-level word BPE, exactly as the ``tokenizers`` library gives them.

Texts are normalised and cut into pre-tokens; each distinct pre-token is merged
once per worker by rank-synchronous array merging (``merging``), and a text's
count is the sum over its pre-tokens.

Defined results: null counts as empty, with 0 tokens; the special strings of the
vocabulary count as one token each wherever they stand, which is the library's
default; white space gives no tokens.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rare_events.llm import words
from rare_events.llm.merging import PairRanks, merge_all
from rare_events.workers import ship_package

CACHED_WORDS = 400_000


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


class WordBpe:
    """A vocabulary file with word-end symbols: lower case, white space dropped."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        vocab, end = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        ids = np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in merges], np.int64)
        self.pairs = PairRanks(ids[:, 0], ids[:, 1], np.arange(len(ids)), ids[:, 2], max(vocab.values()) + 1)
        letters = byte_letters()
        self.inner = np.array([vocab[c] for c in letters])
        self.last = np.array([vocab[c + end] for c in letters])
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")["pattern"]["Regex"]
        self.words = regex.compile(split.replace(r"\s", r"\p{White_Space}")).findall
        self.special = re.compile("|".join(re.escape(t["content"]) for t in spec["added_tokens"]) or r"(?!)")
        self.known: dict[str, int] = {}

    def pre_tokens(self, text: str) -> list[str]:
        if not text.isascii():
            # letters are lowered one by one, so a final sigma is like any other
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return self.words(text.lower())

    def learn(self, new: list[str]) -> None:
        """Count the tokens of pre-tokens not seen before."""
        data, offsets = words.utf8(pa.array(new, pa.large_string()))
        symbols = self.inner[data]
        symbols[offsets[1:] - 1] = self.last[data[offsets[1:] - 1]]
        _, counts = merge_all(symbols, np.diff(offsets), self.pairs)
        self.known.update(zip(new, counts.tolist()))

    def count(self, texts: list[str]) -> list[int]:
        """Number of tokens of each text."""
        extra, split = [0] * len(texts), []
        for i, text in enumerate(texts):
            if "<|" in text or self.special.search(text):
                parts = self.special.split(text)
                extra[i] = len(parts) - 1
                split.append([w for part in parts for w in self.pre_tokens(part)])
            else:
                split.append(self.pre_tokens(text))
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        new = set().union(*split).difference(self.known) if split else set()
        if new:
            self.learn(list(new))
        look = self.known.__getitem__
        return [n + sum(map(look, ws)) for n, ws in zip(extra, split)]


_LOADED: dict[str, WordBpe] = {}


def _counts(name: str, definition):
    def run(batches):
        bpe = _LOADED.get(name) or _LOADED.setdefault(name, WordBpe(definition.value))
        for part in words.slices(batches, "text"):
            texts = pc.fill_null(part.column("text"), "")
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pc.cast(pc.binary_length(texts), pa.int64()), pa.array(bpe.count(texts.to_pylist()), pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"],
            )
    return run


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 2048, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_bytes, n_tokens, over_limit``.

    ``vocabulary`` is the path of a ``tokenizers`` JSON file on the driver.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(vocabulary, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    counted = rows.mapInArrow(_counts(os.path.basename(vocabulary), definition), "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
