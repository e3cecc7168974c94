"""Language identification by rank-order n-gram profiles.

A profile lists the most frequent letter n-grams of a language, best first. A document's own
list is compared with every profile by the out-of-place distance: the sum over its n-grams
of how far each one's rank is from its rank in the profile.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripspark.catalog import read_table
from tripspark.llm.words import slices

PROFILE_SIZE = 400
UNKNOWN = "und"
_CODE_BITS = 21


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point: itself if it is a letter, else 0."""
    return np.fromiter((c if chr(c).isalpha() else 0 for c in range(0x110000)), np.int64, 0x110000)


def letter_ngrams(text: str) -> np.ndarray:
    """Codes of all 1-, 2- and 3-grams of the lower-cased words, which are padded with a blank.

    Every run of characters that are no letters counts as one blank. A text without letters
    has no n-grams.
    """
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    codes = np.concatenate([[0], _letters()[points], [0]])
    codes = codes[np.concatenate([[True], (codes[1:] != 0) | (codes[:-1] != 0)])]
    if len(codes) < 3:
        return np.zeros(0, np.int64)
    pairs = (codes[:-1] << _CODE_BITS) | codes[1:]
    return np.concatenate([codes[codes > 0], pairs, (pairs[:-1] << _CODE_BITS) | codes[2:]])


def most_frequent(grams: np.ndarray, size: int = PROFILE_SIZE) -> np.ndarray:
    """The `size` most frequent codes, best first; ties go to the smaller code."""
    codes, counts = np.unique(grams, return_counts=True)
    if len(codes) > size:
        least = np.partition(counts, len(counts) - size)[len(counts) - size]
        codes, counts = codes[counts >= least], counts[counts >= least]
    return codes[np.argsort(-counts, kind="stable")][:size]


def learn_profiles(labelled: DataFrame, size: int = PROFILE_SIZE) -> dict[str, np.ndarray]:
    """Profiles of all languages in the columns `text` and `lang`, counted over every row.

    Rows with a null in either column teach nothing. The driver receives at most `size`
    n-grams for each language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for part in slices(batches):
            for lang, texts in part.to_pandas().groupby("lang")["text"]:
                codes, counts = np.unique(letter_ngrams("\n".join(texts)), return_counts=True)
                before = seen.get(lang, (codes[:0], counts[:0]))
                codes, place = np.unique(np.concatenate([before[0], codes]), return_inverse=True)
                seen[lang] = codes, np.bincount(place, weights=np.concatenate([before[1], counts])).astype(np.int64)
        for lang, (codes, counts) in seen.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(codes), pa.string()), pa.array(codes), pa.array(counts)], ["lang", "gram", "n"])

    counted = (labelled.select("text", "lang").dropna().mapInArrow(count, "lang string, gram long, n long")
               .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    best = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counted.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= size).toPandas()
    return {str(lang): rows.sort_values("rank")["gram"].to_numpy() for lang, rows in top.groupby("lang")}


def predict_language(documents: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """Add `lang_pred` and `score` to every row from its column `text` alone.

    The score is 1 for a document ranked exactly like the profile and 0 for one that shares
    no n-gram with it; ties go to the first language in alphabetical order. A text that is
    null or has no letter gets `und` and 0, as does every text if no language was learned.
    Columns of the two names are replaced.
    """
    names = sorted(profiles)
    ranks = []
    for name in names:
        order = np.argsort(profiles[name], kind="stable")
        ranks.append((profiles[name][order], order))

    def distance(own: np.ndarray, profile: tuple[np.ndarray, np.ndarray]) -> int:
        codes, rank = profile
        at = np.minimum(np.searchsorted(codes, own), len(codes) - 1)
        apart = np.abs(rank[at] - np.arange(len(own)))
        return int(np.where(codes[at] == own, np.minimum(apart, PROFILE_SIZE), PROFILE_SIZE).sum())

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        found = []
        for text in texts:
            own = most_frequent(letter_ngrams(text)) if text else ()
            if not len(own) or not names:
                found.append((UNKNOWN, 0.0))
                continue
            distances = [distance(own, profile) for profile in ranks]
            best = int(np.argmin(distances))
            found.append((names[best], 1 - distances[best] / (PROFILE_SIZE * len(own))))
        return pd.DataFrame(found, columns=["lang_pred", "score"])

    return (documents.drop("lang_pred", "score").withColumn("_found", predict("text"))
            .select("*", "_found.lang_pred", "_found.score").drop("_found"))


def held_out(documents: DataFrame) -> DataFrame:
    """Add `held_out`: true for the quarter of the ids that no profile may learn from."""
    remainder = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4
    return documents.withColumn("held_out", remainder == 2)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every document with profiles of the documents not held out."""
    documents = held_out(read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang"))
    profiles = learn_profiles(documents.where(~F.col("held_out")))
    return predict_language(documents, profiles).select("doc_id", "held_out", "lang_pred", "score")
