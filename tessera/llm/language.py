"""Language identification with hyperdimensional profiles.

Every letter has a random vector of plus and minus ones. A letter trigram is
the product of its letters' vectors, rotated by two, one and no places; a text
is the sum of its trigrams' vectors, and a language the sum of its texts. A text
belongs to the language whose prototype has the largest cosine with it.

Sums and products are linear in the trigram counts, so a text's dot product with a prototype
is the sum of its trigrams' dot products, which are tabulated once for each task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import letters, small, texts, with_columns_of, worker_cache

DIMENSIONS = 2048
#: Slot 0 is whatever is no letter, 1 to 26 are a to z, and all other letters share the rest.
SLOTS = 64
UNKNOWN = "und"


def letter_slots() -> np.ndarray:
    """The slot of every code point, upper case like lower case."""
    kept = worker_cache("letters")
    if "slots" not in kept:
        slots = np.zeros(0x110000, np.uint8)
        for code in range(0x110000):
            if (char := chr(code)).isalpha():
                low = ord(char.lower()[0])
                slots[code] = low - 96 if 97 <= low <= 122 else 27 + low * 31 % (SLOTS - 27)
        kept["slots"] = slots
    return kept["slots"]


def letter_vectors() -> list[np.ndarray]:
    """Vectors of the slots as first, second and third letter of a trigram."""
    plain = np.random.default_rng(20_240).choice(np.array([-1, 1], np.float32), (SLOTS, DIMENSIONS))
    return [np.roll(plain, by, axis=1) for by in (2, 1, 0)]


def trigrams(text: str) -> np.ndarray:
    """Numbers of the trigrams that hold a letter; runs of other characters count as one."""
    slots = letter_slots()[letters(text)]
    if not slots.any():
        return np.zeros(0, np.int32)
    keep = slots > 0
    keep[1:] |= slots[:-1] > 0
    slots = np.concatenate([[0], slots[keep], [0]]).astype(np.int32)
    return (slots[:-2] * SLOTS + slots[1:-1]) * SLOTS + slots[2:]


def bundle(counts: np.ndarray) -> np.ndarray:
    """The sum of trigram vectors, each taken as often as it occurs."""
    first, second, third = letter_vectors()
    total = np.zeros(DIMENSIONS)
    for a, own in enumerate(counts.reshape(SLOTS, SLOTS, SLOTS)):
        if own.any():
            total += first[a] * (second * (own.astype(np.float64) @ third)).sum(axis=0)
    return total


def similarity_table(prototypes: np.ndarray) -> np.ndarray:
    """Dot product of every trigram's vector with every prototype."""
    first, second, third = letter_vectors()
    table = np.empty((SLOTS, SLOTS, SLOTS, len(prototypes)), np.float32)
    for k, prototype in enumerate(prototypes.astype(np.float32)):
        for a in range(SLOTS):
            table[a, :, :, k] = (second * (first[a] * prototype)) @ third.T
    return table.reshape(-1, len(prototypes))


def learn_profiles(labelled: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, np.ndarray]:
    """A prototype for each language from all labelled texts.

    Each task bundles its own texts and Spark adds the bundles, so the driver
    gets ``DIMENSIONS`` numbers for each language whatever the corpus holds. Rows without
    a language take no part.
    """
    def bundles(batches):
        counts: dict[str, np.ndarray] = {}
        for batch in small(batches):
            for name, x in zip(batch.column(0).to_pylist(), texts(batch.column(1))):
                own = counts.get(name)
                if own is None:
                    own = counts[name] = np.zeros(SLOTS**3, np.int64)
                np.add.at(own, trigrams(x), 1)
        for name, own in counts.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * DIMENSIONS), pa.array(np.arange(DIMENSIONS, dtype=np.int32)), pa.array(bundle(own))],
                names=["lang", "place", "value"])

    rows = labelled.where(F.col(lang).isNotNull()).select(F.col(lang).cast("string").alias("lang"), F.col(text).cast("string").alias("text"))
    sums = rows.mapInArrow(bundles, "lang string, place int, value double").groupBy("lang", "place").agg(F.sum("value").alias("value"))
    profiles: dict[str, np.ndarray] = {}
    for row in sums.collect():
        profiles.setdefault(row["lang"], np.zeros(DIMENSIONS))[row["place"]] = row["value"]
    return {name: profiles[name] for name in sorted(profiles) if profiles[name].any()}


def identify_language(docs: DataFrame, profiles: dict[str, np.ndarray], key: str = "doc_id", text: str = "text") -> DataFrame:
    """The most similar language of every text: ``(key, lang_pred, score)``.

    Prototypes are scaled to one length and what they share is taken off. The score
    is the best cosine's share of all positive cosines, so it lies between 0 and 1.
    Texts that are null or hold no letter get ``und`` and 0.
    """
    names = list(profiles)
    matrix = np.array([p / np.linalg.norm(p) for p in profiles.values()]).reshape(len(names), DIMENSIONS)
    if len(names) > 1:
        matrix = matrix - matrix.mean(axis=0)
        matrix /= np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)

    def predict(batches):
        table = None
        for batch in small(batches):
            table = similarity_table(matrix) if names and table is None else table
            found, scores = [], []
            for x in texts(batch.column(1)):
                grams = trigrams(x)
                if not len(grams) or not names:
                    found.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                dots = table.take(grams, axis=0).sum(axis=0, dtype=np.float64)
                best, positive = int(dots.argmax()), dots.clip(0).sum()
                found.append(names[best])
                scores.append(float(max(dots[best], 0) / positive) if positive > 0 else 0.0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.string()), pa.array(scores, pa.float64())], names=[key, "lang_pred", "score"])

    plain = docs.select(F.col(key), F.col(text).cast("string").alias("text"))
    return plain.mapInArrow(predict, with_columns_of(plain, key, "lang_pred string, score double"))
