"""Toxicity scoring using gradient-boosted trees on dense features, with isotonic calibration."""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmlake.llm.columns import quoted_col, pack_rows, text_or_empty, unpack_rows
from filmlake.llm.toxicity_features import (
    SEVERITIES,
    STEM_LENGTHS,
    distinct_words,
    features,
)
from filmlake.operators.ranking import top_per_group
from filmlake.storage.scratch import Scratch

_N_FOLDS = 5
_CALIBRATION_FOLD = 0
# Z-score of the Wilson lower bound used to estimate a stem's toxic proportion.
_WILSON_Z = 3.0
_ROWS_PER_TREE_TASK = 50_000


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon of weighted word stems and a calibrated tree classifier that scores text features.

    If the training labels lack either class, ``scorer`` is None and every text scores ``base_rate``.
    """

    lexicon: dict[str, float]
    scorer: PipelineModel | None
    base_rate: float

    def score(self, docs: DataFrame, *, text_col: str = "text") -> DataFrame:
        """Add ``score``, the probability that the whole text is toxic. Null text is treated as empty.

        Rows are scored independently, without a shuffle.
        """
        return unpack_rows(self._scored(docs, text_col), score=F.col("score"))

    def drop_toxic(
        self, docs: DataFrame, *, text_col: str = "text", threshold: float = 0.5
    ) -> DataFrame:
        """Return the rows that score below the threshold, unchanged."""
        return unpack_rows(
            self._scored(docs, text_col).filter(F.col("score") < threshold)
        )

    def _scored(self, docs: DataFrame, text_col: str) -> DataFrame:
        if self.scorer is None:
            return pack_rows(docs, score=F.lit(self.base_rate))
        feature_array = features(text_or_empty(text_col), [self.lexicon], F.lit(0))
        return self.scorer.transform(
            pack_rows(docs, features=array_to_vector(feature_array))
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    rows_per_class: int = 5000,
    lexicon_size: int = 5000,
    n_trees: int = 20,
    depth: int = 3,
) -> ToxicityModel:
    """Fit the lexicon, classifier and calibrator on the documents labelled 0 or 1.

    Training uses a pseudo-random sample of at most ``rows_per_class`` documents per class, reweighted to the
    original class distribution, and keeps the ``lexicon_size`` highest-weighted stems. There is no built-in
    lexicon, so any language with labels is supported. Features use out-of-fold lexicons, and calibration uses
    a holdout fold. Other labels and null ids are ignored. Texts are deduplicated, and a text with both labels
    is treated as toxic.
    """
    with Scratch(docs.sparkSession, "toxicity") as scratch:
        texts = docs.select(
            quoted_col(id_col).alias("id"), text_or_empty(text_col).alias("text")
        )
        doc_labels = labels.select(
            quoted_col(id_col).alias("id"),
            quoted_col(label_col).try_cast("double").alias("label"),
        )
        doc_labels = (
            doc_labels.filter(F.col("label").isin(0, 1))
            .groupBy("id")
            .agg(F.max("label").alias("label"))
        )
        doc_labels = scratch.save(doc_labels.join(texts.select("id").distinct(), "id"))
        class_counts = dict(doc_labels.groupBy("label").count().collect())
        base_rate = class_counts.get(1, 0) / max(sum(class_counts.values()), 1)
        if len(class_counts) < 2:
            return ToxicityModel({}, None, base_rate)

        sample = scratch.save(_sample_training_data(texts, doc_labels, rows_per_class))
        *out_of_fold_lexicons, lexicon = _learn_lexicons(sample, lexicon_size, scratch)
        sample_counts = dict(sample.groupBy("label").count().collect())
        class_weights = [
            class_counts[label] / sample_counts.get(label, 1) for label in (0, 1)
        ]
        examples = sample.select(
            "fold",
            "label",
            F.when(F.col("label") == 1, class_weights[1])
            .otherwise(class_weights[0])
            .alias("weight"),
            array_to_vector(
                features(F.col("text"), out_of_fold_lexicons, F.col("fold"))
            ).alias("features"),
        )
        n_partitions = 1 + sum(sample_counts.values()) // _ROWS_PER_TREE_TASK
        return ToxicityModel(
            lexicon,
            _fit_scorer(scratch.save(examples).coalesce(n_partitions), n_trees, depth),
            base_rate,
        )


def _sample_training_data(
    texts: DataFrame, doc_labels: DataFrame, rows_per_class: int
) -> DataFrame:
    """Sample distinct texts with ``label`` and ``fold``. Ids are sampled first to avoid shuffling all texts."""
    clean, toxic = (
        doc_labels.filter(F.col("label") == label)
        .orderBy(F.xxhash64("id"), "id")
        .limit(rows_per_class)
        for label in (0, 1)
    )
    sampled = texts.join(F.broadcast(clean.unionByName(toxic)), "id")
    one_per_id = sampled.groupBy("id", "label").agg(F.max("text").alias("text"))
    n_partitions = texts.sparkSession.sparkContext.defaultParallelism
    deduplicated = (
        one_per_id.groupBy("text")
        .agg(F.max("label").alias("label"))
        .repartition(n_partitions, "text")
    )
    return deduplicated.withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(_N_FOLDS)))


def _learn_lexicons(
    sample: DataFrame, lexicon_size: int, scratch: Scratch
) -> list[dict[str, float]]:
    """Return one out-of-fold lexicon per fold, followed by the lexicon for the full sample."""
    words = sample.select(
        "fold", "label", F.explode(distinct_words(F.col("text"))).alias("word")
    )
    # Every word emits the empty stem, so its counts are the total word counts.
    with_lengths = words.withColumn("length", F.explode(F.lit([0, *STEM_LENGTHS])))
    max_stem_length = F.least(
        *(F.when(F.length("word") <= n, n) for n in STEM_LENGTHS),
        F.lit(max(STEM_LENGTHS)),
    )
    stems = with_lengths.filter(F.col("length") <= max_stem_length).withColumn(
        "stem", F.left("word", "length")
    )

    def count_out_of_fold(label: int) -> Column:
        return F.array(
            *(
                F.count_if((F.col("label") == label) & (F.col("fold") != i))
                for i in range(_N_FOLDS + 1)
            )
        )

    counts = stems.groupBy("stem").agg(
        count_out_of_fold(1).alias("toxic"), count_out_of_fold(0).alias("clean")
    )
    counts = scratch.save(
        counts.filter((F.col("toxic")[_N_FOLDS] > 1) | (F.col("stem") == ""))
    )
    lexicons: list[dict[str, float]] = [{} for _ in range(_N_FOLDS + 1)]
    if (totals := counts.filter(F.col("stem") == "").first()) is None:
        return lexicons

    weights = (
        _lower_bound_log_odds(F.col("toxic")[i], F.col("clean")[i])
        - F.log(F.lit((n_toxic + 1) / (n_clean + 1)))
        for i, (n_toxic, n_clean) in enumerate(zip(totals.toxic, totals.clean))
    )
    entries = counts.select(
        "stem", F.posexplode(F.array(*weights)).alias("lexicon", "weight")
    )
    candidates = entries.filter(F.col("weight") >= min(SEVERITIES))
    for entry in top_per_group(
        candidates, "lexicon", [F.desc("weight"), "stem"], lexicon_size
    ).collect():
        lexicons[entry.lexicon][entry.stem] = entry.weight
    return lexicons


def _lower_bound_log_odds(n_toxic: Column, n_clean: Column) -> Column:
    """Return the log odds of the Wilson lower bound on the toxic proportion, or null if ``n_toxic`` is below 2."""
    n, z = n_toxic + n_clean, _WILSON_Z
    lower_bound = (
        n_toxic + z * z / 2 - z * F.sqrt(n_toxic * n_clean / n + z * z / 4)
    ) / (n + z * z)
    return F.when(n_toxic > 1, F.log(lower_bound / (1 - lower_bound)))


def _fit_scorer(examples: DataFrame, n_trees: int, depth: int) -> PipelineModel:
    is_holdout = F.col("fold") == _CALIBRATION_FOLD
    training = examples.filter(~is_holdout)
    calibration = examples.filter(is_holdout)
    if examples.select(is_holdout, "label").distinct().count() < 4:
        # With very few labels, one split would be missing a class, so use all examples for both.
        training = calibration = examples
    gbt_model = GBTClassifier(
        weightCol="weight",
        maxIter=n_trees,
        maxDepth=depth,
        maxBins=128,
        minInstancesPerNode=2,
        stepSize=0.3,
        checkpointInterval=-1,
        seed=0,
    ).fit(training)
    calibrator = IsotonicRegression(
        featuresCol="rawPrediction",
        featureIndex=1,
        weightCol="weight",
        predictionCol="score",
    )
    return PipelineModel([gbt_model, calibrator.fit(gbt_model.transform(calibration))])
