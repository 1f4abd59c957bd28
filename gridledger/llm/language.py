"""Language identification in two steps: the language family first, then the language within it.

Families, and the languages of one family, are told apart by linear support vector machines, one for
every pair, over hashed byte trigrams of the lower-case letters.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from gridledger.llm.texts import fold, ship_package
from gridledger.llm.training import fit_in_task, labelled_sample
from gridledger.sources.tables import read_table

BITS = 14
ROWS_PER_LANGUAGE = 1_500
UNDETERMINED = "und"
# Languages by family; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ["en", "de", "nl", "sv", "da", "no", "nb", "nn", "is", "af"],
    "romance": ["fr", "es", "pt", "it", "ro", "ca", "gl"],
    "slavic": ["ru", "uk", "be", "bg", "mk", "sr", "hr", "bs", "sl", "cs", "sk", "pl"],
    "uralic": ["fi", "et", "hu"],
    "turkic": ["tr", "az", "kk", "uz"],
    "indo-aryan": ["hi", "ur", "bn", "mr", "ne", "gu", "pa"],
    "semitic": ["ar", "he", "mt", "am"],
}
FAMILY_OF = {language: family for family, languages in FAMILIES.items() for language in languages}
# ASCII signs other than letters become spaces.
LETTERS = bytes(byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256))
ANY_LETTER = regex.compile(r"\p{L}")


def features(text: str) -> np.ndarray:
    """Trigram counts of a text, scaled to length one."""
    letters = b" " + b" ".join(text.lower().encode().translate(LETTERS).split()) + b" "
    data = np.frombuffer(letters, np.uint8).astype(np.uint32)
    grams = (data[:-2] | data[1:-1] << np.uint32(8) | data[2:] << np.uint32(16)) * np.uint32(2654435761)
    counts = np.bincount(grams >> np.uint32(32 - BITS), minlength=1 << BITS).astype(np.float32)
    return counts / max(1.0, float(np.linalg.norm(counts)))


def separate(examples: list[tuple[np.ndarray, np.ndarray]], sides: np.ndarray, cost: float = 10.0, passes: int = 8) -> np.ndarray:
    """A linear support vector machine by dual coordinate descent; ``sides`` are 1 or -1."""
    weights, shares = np.zeros(1 << BITS), np.zeros(len(examples))
    order = np.random.default_rng(0).permutation(len(examples))
    for _ in range(passes):
        for k in order:
            at, values = examples[k]
            share = min(max(shares[k] - (sides[k] * (weights[at] @ values) - 1), 0), cost)
            weights[at] += (share - shares[k]) * sides[k] * values
            shares[k] = share
    return weights.astype(np.float32)


def fit_pairs(examples: list[tuple[np.ndarray, np.ndarray]], names: np.ndarray) -> dict[tuple[str, str], np.ndarray]:
    """One machine for every pair of names, positive for the first."""
    machines = {}
    for first, second in combinations(sorted(set(names)), 2):
        chosen = np.flatnonzero((names == first) | (names == second))
        machines[first, second] = separate([examples[k] for k in chosen], np.where(names[chosen] == first, 1.0, -1.0))
    return machines


def fit_languages(pairs: Iterator[tuple[str | None, str]]) -> dict:
    """The machines between families and, for each family, between its languages."""
    examples, languages = [], []
    for text, language in pairs:
        if text and ANY_LETTER.search(text):
            values = features(text)
            at = np.flatnonzero(values)
            examples.append((at, values[at]))
            languages.append(language)
    names = np.array(languages, object)
    families = np.array([FAMILY_OF.get(language, language) for language in languages], object)
    members = defaultdict(list)
    for family, language in sorted(set(zip(families, names))):
        members[family].append(language)
    within = {}
    for family in members:
        chosen = np.flatnonzero(families == family)
        within[family] = fit_pairs([examples[k] for k in chosen], names[chosen])
    return {"members": dict(members), "families": fit_pairs(examples, families), "within": within}


def vote(names: list[str], machines: dict[tuple[str, str], np.ndarray], values: np.ndarray) -> tuple[str, float]:
    """The name that wins most comparisons (then by margin), and how clearly it wins the closest."""
    wins, margins = dict.fromkeys(names, 0.0), defaultdict(list)
    for (first, second), weights in machines.items():
        margin = float(weights @ values)
        wins[first if margin >= 0 else second] += 1
        margins[first].append(margin)
        margins[second].append(-margin)
    best = max(names, key=lambda name: (wins[name], sum(margins[name])))
    return best, 1 / (1 + float(np.exp(-3 * min(margins[best], default=10.0))))


def predict(model: dict, text: str | None) -> tuple[str, float]:
    if not text or not model["members"] or not ANY_LETTER.search(text):
        return UNDETERMINED, 0.0
    values = features(text)
    family, sure = vote(list(model["members"]), model["families"], values)
    language, surer = vote(model["members"][family], model["within"][family], values)
    return language, sure * surer


def language_of(spark: SparkSession, model: dict) -> object:
    """A function from a text column to a struct of ``lang`` and ``score`` (0 to 1).

    Null texts and texts without a letter are undetermined, with score 0.
    """
    shared = spark.sparkContext.broadcast(model)

    @arrow_udf("lang string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        found = [predict(shared.value, text.as_py()) for text in texts]
        return pa.StructArray.from_arrays(
            [pa.array([lang for lang, _ in found], pa.string()), pa.array([score for _, score in found], pa.float64())],
            names=["lang", "score"])

    return identify


def document_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every document; a third of the ids is held out of the training."""
    ship_package(spark)
    table = read_table(spark, tables_dir, "documents")
    held_out = fold("doc_id", 3) == 1
    labels = table.filter(~held_out).select("doc_id", F.col("lang").alias("label"))
    model = fit_in_task(labelled_sample(table, labels, ROWS_PER_LANGUAGE, within=F.col("label")), fit_languages)
    found = table.select("doc_id", held_out.alias("held_out"), language_of(spark, model)(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
