"""Language identification by interpolated Kneser-Ney character models.

Each language has a model of four-character sequences, learned from a bounded number of texts.
Letters count in lower case; everything between letters counts as one gap.  A sequence is a
64-bit number of four 16-bit letters, and the models are arrays sorted by it, with one column
of log-probabilities for each language.  A text gets the language in which it has the lowest
cross-entropy a character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.llm.storage import written

ORDER = 4
DISCOUNT = 0.75
#: Different texts that a language's model learns from, give or take a few in a hundred.  Choosing
#: them by a hash of the text bounds the models at any size of the corpus.
MODEL_TEXTS = 20_000
#: Share of a language's texts that no model learns from, so that they can set the limit for known
#: languages.  Languages with fewer texts than FEW_TEXTS need them all.
LEFT_OUT = 0.05
FEW_TEXTS = 100
_SLOTS = 1_000_000
#: Characters counted at a time.
COUNT_CHARACTERS = 1 << 21
#: Texts whose cross-entropies set the limit for a known language, and the share within it.
CALIBRATION_ROWS = 2_000
KNOWN_SHARE = 0.995
UNDETERMINED = "und"

_letters: list[np.ndarray] = []


def characters(text: str | None) -> np.ndarray:
    """The text's letters as numbers, with 0 for each gap and one gap at either end."""
    if not _letters:
        table = np.arange(1 << 16, dtype=np.uint64)
        table[[not chr(c).isalpha() for c in range(1 << 16)]] = 0
        _letters.append(table)
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    # Letters beyond the first 65,536 characters are folded into them and stay letters.
    found = _letters[0][codes & np.uint32(0xFFFF)]
    if len(codes) and codes.max() > 0xFFFF:
        far = np.flatnonzero(codes > 0xFFFF)
        found[far] = [c & 0xFFFF or 1 if chr(c).isalpha() else 0 for c in codes[far].tolist()]
    found = np.concatenate((np.zeros(1, np.uint64), found, np.zeros(1, np.uint64)))
    return found[np.concatenate(([True], (found[1:] != 0) | (found[:-1] != 0)))]


def sequences(codes: np.ndarray) -> np.ndarray:
    """The sequence of four that ends at each character after the first gap."""
    padded = np.concatenate((np.zeros(ORDER - 2, np.uint64), codes))
    out = padded[ORDER - 1 :].copy()
    for back in range(1, ORDER):
        out |= padded[ORDER - 1 - back : -back] << np.uint64(16 * back)
    return out


def sequence_counts(texts: DataFrame) -> DataFrame:
    """lang, sequence and count over all rows of texts (lang, text)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[np.ndarray]] = {}
        size = 0

        def flush() -> pa.RecordBatch:
            parts = {lang: np.unique(np.concatenate(found), return_counts=True) for lang, found in held.items()}
            langs = np.repeat(list(parts), [len(v) for v, _ in parts.values()])
            values = np.concatenate([v for v, _ in parts.values()]).view(np.int64)
            return pa.record_batch(
                [pa.array(langs.tolist(), pa.string()), values, np.concatenate([c for _, c in parts.values()])],
                ["lang", "sequence", "count"],
            )

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                found = sequences(characters(text.as_py()))
                held.setdefault(lang, []).append(found)
                size += len(found)
                if size >= COUNT_CHARACTERS:
                    yield flush()
                    held, size = {}, 0
        if size:
            yield flush()

    counts = texts.select("lang", "text").mapInArrow(count, "lang string, sequence long, count long")
    return counts.groupBy("lang", "sequence").agg(F.sum("count").alias("count"))


def shared_out(texts: DataFrame) -> DataFrame:
    """texts (lang, text) with learned, which is true where the language's model learns from the row.

    Copies of a text are on the same side."""
    # One row for each language.
    sizes = texts.groupBy("lang").agg(F.approx_count_distinct("text").alias("_texts"))
    share = F.when(F.col("_texts") < FEW_TEXTS, 1.0).otherwise(
        F.least(F.lit(1 - LEFT_OUT), F.lit(MODEL_TEXTS) / F.col("_texts"))
    )
    slot = F.pmod(F.xxhash64("text"), F.lit(_SLOTS))
    return texts.join(F.broadcast(sizes), "lang").select("lang", "text", (slot < share * _SLOTS).alias("learned"))


@dataclass
class LanguageModel:
    """For each length: sorted sequences and their log-probabilities, and sorted contexts and
    the log-weights with which each passes on to the next shorter sequence."""

    languages: list[str]
    grams: list[tuple[np.ndarray, np.ndarray]]
    contexts: list[tuple[np.ndarray, np.ndarray]]
    floor: float
    limit: float = np.inf

    def log_probabilities(self, found: np.ndarray, length: int = ORDER) -> np.ndarray:
        """One row for each sequence, one column for each language."""
        if not length:
            return np.full((len(found), len(self.languages)), self.floor, np.float32)
        keys, values = self.grams[length - 1]
        place = np.minimum(np.searchsorted(keys, found), len(keys) - 1)
        out = values[place]
        missing = np.flatnonzero(keys[place] != found)
        if len(missing):
            rest = found[missing]
            shorter = rest & np.uint64((1 << (16 * (length - 1))) - 1)
            out[missing] = self.log_probabilities(shorter, length - 1)
            keys, values = self.contexts[length - 1]
            context = rest >> np.uint64(16)
            place = np.minimum(np.searchsorted(keys, context), len(keys) - 1)
            known = keys[place] == context
            out[missing[known]] += values[place[known]]
        return out

    def cross_entropies(self, text: str | None) -> np.ndarray | None:
        """Nats a character in each language; None for a text without letters."""
        codes = characters(text)
        if not codes.any():
            return None
        return -self.log_probabilities(sequences(codes)).mean(axis=0, dtype=np.float64)


def fit_models(languages: list[str], keys: np.ndarray, counts: np.ndarray) -> LanguageModel:
    """Models from sorted sequences and their counts, one column for each language."""
    levels = [(keys, counts)]
    for length in range(ORDER - 1, 0, -1):
        # A shorter sequence counts once for each character seen before it.
        shorter, place = np.unique(keys & np.uint64((1 << (16 * length)) - 1), return_inverse=True)
        kinds = np.zeros((len(shorter), len(languages)))
        np.add.at(kinds, place, (counts > 0).astype(float))
        keys, counts = shorter, kinds
        levels.append((keys, counts))
    model = LanguageModel(languages, [], [], -float(np.log(len(keys) + 1)))
    for length, (keys, counts) in enumerate(reversed(levels), 1):
        contexts, place = np.unique(keys >> np.uint64(16), return_inverse=True)
        total, kinds = np.zeros((2, len(contexts), len(languages)))
        np.add.at(total, place, counts)
        np.add.at(kinds, place, (counts > 0).astype(float))
        passed = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1)
        lower = np.exp(model.log_probabilities(keys & np.uint64((1 << (16 * (length - 1))) - 1), length - 1))
        own = np.maximum(counts - DISCOUNT, 0) / np.maximum(total, 1)[place]
        model.grams.append((keys, np.log(own + passed[place] * lower).astype(np.float32)))
        model.contexts.append((contexts, np.log(passed).astype(np.float32)))
    return model


def fit_languages(texts: DataFrame) -> LanguageModel | None:
    """Models of all languages in texts (lang, text); rows with a null are left out.

    None if no language has a text.
    """
    texts = shared_out(texts.where("lang is not null and text is not null"))
    table = written(sequence_counts(texts.where("learned")), "sequences").toArrow()
    if not table.num_rows:
        return None
    languages = sorted(set(table["lang"].to_pylist()))
    column = np.searchsorted(languages, table["lang"].to_pylist())
    keys, row = np.unique(table["sequence"].to_numpy().view(np.uint64), return_inverse=True)
    matrix = np.zeros((len(keys), len(languages)))
    matrix[row, column] = table["count"].to_numpy()
    model = fit_models(languages, keys, matrix)
    sample = texts.where("not learned").orderBy(F.xxhash64("text"), "text").select("text").limit(CALIBRATION_ROWS)
    return calibrated(model, [r[0] for r in sample.collect()])


def calibrated(model: LanguageModel, texts: list[str]) -> LanguageModel:
    """The model with the limit within which KNOWN_SHARE of texts in its languages lie."""
    found = [c.min() for c in map(model.cross_entropies, texts) if c is not None]
    if found:
        model.limit = float(np.quantile(found, KNOWN_SHARE))
    return model


def language(model: LanguageModel | None, text: Column | str) -> Column:
    """A struct of lang_pred, score (0 to 1) and known for a text column.

    lang_pred is `und`, with score 0, for a null text and one without letters.  known is false
    where the text fits its best language worse than nearly all texts of the corpus do; a caller
    who wants unknown languages rejected drops those.  score compares the languages: it is the
    best one's share of exp(-cross-entropy), sharpened by up to twenty characters.
    """

    @F.arrow_udf("lang_pred string, score double, known boolean")
    def identify(texts: pa.Array) -> pa.Array:
        langs, scores, known = [], [], []
        for text in texts:
            found = model.cross_entropies(text.as_py()) if model else None
            if found is None:
                langs.append(UNDETERMINED)
                scores.append(0.0)
                known.append(False)
                continue
            best = int(found.argmin())
            langs.append(model.languages[best])
            scores.append(float(1 / np.exp(min(20, len(text.as_py())) * (found[best] - found)).sum()))
            known.append(bool(found[best] <= model.limit))
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(known, pa.bool_())],
            ["lang_pred", "score", "known"],
        )

    return identify.asNondeterministic()(F.col(text) if isinstance(text, str) else text)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, held_out, lang_pred, score and known of every document.

    A third of the documents, by a checksum of their id, is held out of the models.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit_languages(docs.where(~held_out).select(F.col("lang").cast("string"), F.col("text").cast("string")))
    found = docs.select(
        F.col("doc_id").cast("long"), held_out.alias("held_out"), language(model, F.col("text").cast("string")).alias("l")
    )
    return found.select("doc_id", "held_out", "l.*")
