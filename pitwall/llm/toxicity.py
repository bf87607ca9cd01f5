"""Toxicity scores from boosted trees over a few dense features.

The features say how densely insults occur, how close they stand to a "you",
and how much of the text is capitals, punctuation or disguised words. The
insults are a short list of common ones, and words and word beginnings that occur
far more often in toxic texts. A gradient-boosted ensemble turns the features into a margin, and
isotonic regression on other texts turns that into a probability.

Word list, trees and calibration are each fitted on a part of the sample of
their own, so no step trusts what an earlier one has memorised.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.batches import append_columns
from pitwall.llm.components import stored

#: Labelled texts that the fit uses at most.
FIT_TEXTS = 20_000
#: Words and stems that are learned as insults at most, the most telling ones first.
LEARNED_WORDS = 500
#: Longer words also count under their first letters, which catches inflected forms.
STEM_LETTERS = (4, 5)
#: Common insults in English, German, French and Spanish.
INSULTS = """
    asshole bastard bitch clown cretin cunt dumb fool idiot idiots imbecile loser losers moron
    morons pathetic retard scum scumbag shithead slut stupid trash vermin whore worthless
    abschaum arschloch blödmann depp dummkopf hurensohn idioten miststück schlampe trottel versager
    abruti connard connasse crétin débile imbécile minable ordure pourriture salaud salope
    basura cabrón cretino escoria estúpido gilipollas idiota inútil maldito payaso puta
""".split()
SECOND_PERSON = frozenset("""
    you your yours yourself u ur du dich dir dein deine deinen ihr euch
    tu te toi ton ta tes vous votre vos tú ti tus usted ustedes vosotros
""".split())
#: Characters that stand in for letters, and the letters.
DISGUISES = str.maketrans("013457@$", "oieastas")
WORD = re.compile(r"[^\W_]+")
DISGUISED = re.compile(r"[^\W\d_]+(?:[0-9@$*.\-_]+[^\W\d_]+)+")
NEAR = 6
N_FEATURES = 10


def features(text: str | None, insults: frozenset[str]) -> list[float]:
    """Ten numbers that do not depend on the order of magnitude of the length."""
    text = text or ""
    words, (short, long) = WORD.findall(text.lower()), STEM_LETTERS
    n, size = max(1, len(words)), max(1, len(text))
    hits = [i for i, w in enumerate(words)
            if w in insults or w[:short] + "*" in insults or w[:long] + "*" in insults]
    disguised = DISGUISED.findall(text)
    plain = [re.sub(r"[*.\-_]", "", w.lower().translate(DISGUISES)) for w in disguised]
    hidden = sum(w in insults for w in plain)
    aimed = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR):i + NEAR + 1]) for i in hits)
    capitals = len(re.findall(r"[A-Z]", text))
    return [100 * (len(hits) + hidden) / n, float(min(20, len(hits) + hidden)),
            float(min(20, len({words[i] for i in hits}))), 100 * hidden / n,
            100 * len(disguised) / n, aimed / max(1, len(hits)), capitals / size,
            (text.count("!") + text.count("?")) / size,
            len(re.findall(r"[^\w\s.,]", text)) / size, float(min(n, 1000))]


@dataclass(frozen=True)
class ToxicityModel:
    """The fitted steps; without trees every text gets the share of toxic ones."""

    insults: frozenset[str]
    share: float
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def learn_insults(texts: DataFrame) -> list[str]:
    """Words and stems that are surely more frequent in toxic texts than in clean ones.

    A stem is marked by a star at its end.
    """
    words = F.split(F.lower("text"), r"[^\p{L}\p{N}]+")
    stems = [F.transform(F.filter(words, lambda w, n=n: F.length(w) > n),
                         lambda w, n=n: F.concat(F.substring(w, 1, n), F.lit("*")))
             for n in STEM_LETTERS]
    words = texts.select("toxic", F.explode(F.array_distinct(
        F.concat(words, *stems))).alias("word")).where("word != ''")
    totals = texts.agg(F.sum("toxic"), F.count("*")).first()
    toxic, clean = (totals[0] or 0) + 1, totals[1] - (totals[0] or 0) + 1
    counts = words.groupBy("word").agg(F.sum("toxic").alias("bad"), F.count("*").alias("all"))
    odds = (F.log((F.col("bad") + 0.5) / toxic) - F.log((F.col("all") - F.col("bad") + 0.5) / clean)
            - 2 * F.sqrt(1 / (F.col("bad") + 0.5) + 1 / (F.col("all") - F.col("bad") + 0.5)))
    telling = counts.where("bad >= 3").withColumn("odds", odds).where("odds > 0.5")
    return [row.word for row in telling.orderBy(F.desc("odds"), "word").limit(LEARNED_WORDS)
            .select("word").collect()]


def _with_features(df: DataFrame, insults: frozenset[str],
                   texts: Callable[[pa.RecordBatch], pa.Array]) -> DataFrame:
    def compute(part: pa.RecordBatch) -> list:
        return [[features(t, insults) for t in texts(part).to_pylist()]]

    return append_columns(df, "__features array<double>", compute).withColumn(
        "__features", array_to_vector("__features"))


def fit(docs: DataFrame, labels: DataFrame, text: str = "text", toxic: str = "toxic",
        doc_id: str = "doc_id") -> ToxicityModel:
    """Fit on texts whose ``labels`` say 1 (toxic) or 0.

    At most ``FIT_TEXTS`` labelled texts are used, picked by a hash of their id.
    Null labels are left out. Where only one label occurs, or none, there is
    nothing to fit and every text gets the same score.
    """
    known = labels.select(F.col(doc_id).alias("doc_id"), F.col(toxic).cast("int").alias("toxic"))
    known = known.where("toxic IN (0, 1)")
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    known = known.where(place < 1_000_000 * FIT_TEXTS // max(1, known.count()))
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    sample = stored(texts.join(F.broadcast(known), "doc_id").select(
        F.coalesce("text", F.lit("")).alias("text"), "toxic",
        F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(10)).alias("part")), "toxicity-sample")
    insults = frozenset(INSULTS).union(learn_insults(sample.where("part < 4")))
    rest = _with_features(sample.where("part >= 4"), insults,
                          lambda rows: rows.column("text")).drop("text")
    rest = stored(rest, "toxicity-features").coalesce(6)
    counts = {(row.late, row.toxic): row["count"] for row in
              rest.groupBy((F.col("part") >= 8).alias("late"), "toxic").count().collect()}
    share = sum(n for (_, y), n in counts.items() if y) / max(1, sum(counts.values()))
    if len(counts) < 4:
        return ToxicityModel(insults, share)
    trees = GBTClassifier(featuresCol="__features", labelCol="toxic", maxIter=20, maxDepth=3,
                          stepSize=0.3, minInstancesPerNode=5, seed=1).fit(rest.where("part < 8"))
    margins = _margin(trees.transform(rest.where("part >= 8")))
    calibration = IsotonicRegression(featuresCol="__margin", labelCol="toxic",
                                     predictionCol="__chance").fit(margins)
    return ToxicityModel(insults, share, trees, calibration)


def _margin(scored: DataFrame) -> DataFrame:
    return scored.withColumn("__margin", vector_to_array("probability")[1]).drop(
        "rawPrediction", "probability", "prediction")


def score(df: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``df`` with ``toxicity``, the chance from 0 to 1 that each whole text is toxic.

    Null and empty texts are scored like a text without words. Rows and other
    columns stay as they are; a column named ``toxicity`` is replaced.
    """
    if model.trees is None:
        return df.withColumn("toxicity", F.lit(model.share))
    # The trees add columns under fixed names, so the row travels as one column.
    rows = df.select(F.struct(*df.drop("toxicity").columns).alias("__row"))
    rows = _with_features(rows, model.insults, lambda rows: rows.column("__row").field(text))
    found = model.calibration.transform(_margin(model.trees.transform(rows)))
    # Calibration is a step function; a trace of the margin orders texts on one step.
    chance = F.col("__chance") * 0.999 + F.col("__margin") * 0.001
    return found.select("__row.*", chance.alias("toxicity"))
