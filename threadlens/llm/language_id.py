"""Language identification by prediction by partial matching over bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.llm.common import held_out, sample_by_hash
from threadlens.llm.pieces import in_slices, text_bytes

UNKNOWN = "und"
# Bytes that can be part of a letter get a symbol each; all others share symbol 0.
SYMBOLS = np.cumsum(np.isin(np.arange(256), [*range(97, 123), *range(128, 256)])) * np.isin(np.arange(256), [*range(97, 123), *range(128, 256)])
SIZE = int(SYMBOLS.max()) + 1
# Bytes of context, and text bytes that are scored together.
ORDER, SLICE = 4, 2 << 20


def grams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of the texts, the number of its context and symbol, and the offset of each text among them.

    Runs of symbol 0 count once. Before a text's start the context is symbol 0.
    """
    data, offsets = text_bytes(pc.utf8_lower(texts.cast(pa.large_string())))
    symbols = SYMBOLS[data]
    kept = np.ones(len(symbols), bool)
    kept[1:] = (symbols[1:] != 0) | (symbols[:-1] != 0)
    kept[offsets[:-1][offsets[:-1] < len(symbols)]] = True
    offsets = np.concatenate([[0], np.cumsum(kept)])[offsets]
    symbols = symbols[kept].astype(np.int64)
    place = np.arange(len(symbols)) - np.repeat(offsets[:-1], np.diff(offsets))
    out = symbols.copy()
    for back in range(1, order + 1):
        before = np.zeros_like(symbols)
        before[back:] = symbols[:-back]
        out += before * (place >= back) * SIZE**back
    return out, offsets


@dataclass
class ContextTree:
    """Frozen code lengths in bits of the contexts that some language's sample holds, whatever their length.

    ``found[k]`` has the sorted numbers of contexts of ``k`` bytes with the next
    symbol, ``costs[k]`` their code lengths, one column a language;
    ``contexts[k]`` and ``escapes[k]`` have the contexts alone and the cost of
    leaving them for a shorter one.
    """

    languages: list[str]
    found: list[np.ndarray]
    costs: list[np.ndarray]
    contexts: list[np.ndarray]
    escapes: list[np.ndarray]

    def code_lengths(self, numbers: np.ndarray) -> np.ndarray:
        """Bits that each language needs for the last symbol of each of ``numbers``, given the ones before."""
        bits = np.zeros((len(numbers), len(self.languages)), np.float32)
        rest = np.arange(len(numbers))
        for k in range(len(self.found) - 1, -1, -1):
            own = numbers[rest] % SIZE ** (k + 1)
            at, known = positions(self.found[k], own)
            bits[rest[known]] += self.costs[k][at[known]]
            rest, left = rest[~known], own[~known] // SIZE
            at, known = positions(self.contexts[k], left)
            bits[rest[known]] += self.escapes[k][at[known]]
        bits[rest] += np.log2(SIZE)
        return bits

    def score(self, texts: pa.Array) -> np.ndarray:
        """Bits that each language needs for each text. Equal contexts are looked up once."""
        numbers, offsets = grams(texts, len(self.found) - 1)
        distinct, place = np.unique(numbers, return_inverse=True)
        bits = self.code_lengths(distinct)
        sums = [np.concatenate([[0], np.cumsum(column[place], dtype=np.float64)])[offsets] for column in bits.T]
        return np.diff(np.stack(sums, axis=1), axis=0) if sums else np.zeros((len(texts), 0))


def positions(ordered: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``wanted`` stand in ``ordered``, and which of them are there."""
    at = np.minimum(np.searchsorted(ordered, wanted), max(len(ordered) - 1, 0))
    return at, (ordered[at] == wanted) if len(ordered) else np.zeros(len(wanted), bool)


def context_tree(languages: list[str], language: np.ndarray, numbers: np.ndarray, counts: np.ndarray, order: int) -> ContextTree:
    """The tree of all languages from how often each number, as ``grams`` gives it, occurs in each one's sample.

    The longest context in which a language saw the symbol codes it. Every longer
    one that it saw costs an escape, whose probability is the share of distinct
    symbols there (method C). A symbol never seen is coded uniformly at the end.
    """
    tree = ContextTree(languages, [], [], [], [])
    shorter = None
    for k in range(order + 1):
        own, place = np.unique(numbers % SIZE ** (k + 1), return_inverse=True)
        seen = np.zeros((len(own), len(languages)))
        np.add.at(seen, (place, language), counts)
        contexts, of = np.unique(own // SIZE, return_inverse=True)
        total, distinct = np.zeros((len(contexts), len(languages))), np.zeros((len(contexts), len(languages)))
        np.add.at(total, of, seen)
        np.add.at(distinct, of, seen > 0)
        whole = np.maximum(total + distinct, 1)
        escapes = -np.log2(np.where(total > 0, distinct / whole, 1.0))
        below = np.log2(SIZE) if shorter is None else shorter[np.searchsorted(tree.found[-1], own % SIZE**k)]
        shorter = np.where(seen > 0, -np.log2(np.maximum(seen, 1) / whole[of]), escapes[of] + below)
        for part, values in ((tree.found, own), (tree.costs, shorter.astype(np.float32)), (tree.contexts, contexts), (tree.escapes, escapes.astype(np.float32))):
            part.append(values)
    return tree


def train_context_tree(sample: DataFrame, order: int = ORDER) -> ContextTree:
    """A tree from ``sample(lang, text)``. Tasks count the contexts; the driver gets counts, never texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch.column(0).unique().to_pylist():
                own = batch.column(1).filter(pc.equal(batch.column(0), lang))
                for texts in in_slices(own, SLICE):
                    numbers, counts = np.unique(grams(texts, order)[0], return_counts=True)
                    yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(numbers), pa.string()), "number": numbers, "n": counts})

    counted = sample.select("lang", "text").mapInArrow(count, "lang string, number long, n long").groupBy("lang", "number").agg(F.sum("n").alias("n"))
    table = counted.toArrow().sort_by([("lang", "ascending"), ("number", "ascending")])
    languages = sorted(set(table.column("lang").unique().to_pylist()))
    language = pc.index_in(table.column("lang"), pa.array(languages, pa.string())).to_numpy().astype(np.int64)
    return context_tree(languages, language, table.column("number").to_numpy(), table.column("n").to_numpy(), order)


def predicted_language(text: Column, tree: ContextTree, session) -> Column:
    """Struct of the language with the shortest code and its probability among the languages, all equally likely before.

    ``und`` and 0 for null texts, texts without a letter and an empty tree.
    """
    shared = session.sparkContext.broadcast(tree)

    @F.arrow_udf("language string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = shared.value
        for texts in batches:
            none = texts.is_null().to_numpy(zero_copy_only=False)
            if none.all() or not own.languages:
                names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
            else:
                bits = np.concatenate([own.score(part) for part in in_slices(texts, SLICE)])
                best = bits.argmin(axis=1)
                names = [UNKNOWN if n else own.languages[b] for n, b in zip(none, best)]
                more = bits.min(axis=1, keepdims=True) - bits
                scores = np.where(none, 0.0, 1 / np.exp2(np.maximum(more, -1000)).sum(axis=1))
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["language", "score"])

    return predict(F.when(text.rlike(r"\p{L}"), text))


def identify_languages(docs: DataFrame, rows_per_language: int = 400, order: int = ORDER) -> DataFrame:
    """Predict the language of every row: ``doc_id``, ``held_out``, ``lang_pred`` and ``score``.

    Learns from about ``rows_per_language`` whole texts of each value of
    ``lang``, chosen by hash, leaving out every fifth document. Predictions use
    the text alone. Contexts have up to ``order`` bytes, however many languages
    there are: only those that a sample holds are stored.
    """
    labelled = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out(F.col("doc_id")))
    tree = train_context_tree(sample_by_hash(labelled.select("doc_id", "lang", "text"), "doc_id", "lang", rows_per_language), order)
    found = predicted_language(F.col("text"), tree, docs.sparkSession)
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.language").alias("lang_pred"), F.col("found.score").alias("score")
    )
