"""Toxicity scoring with gradient-boosted trees over dense text features, calibrated by isotonic regression.

The features are lexicon densities, the proximity of lexicon matches to second-person pronouns, and the rates of
all-caps words, emphatic punctuation and obfuscated words. Part of the lexicon is learned from the labels, so training
features use out-of-fold lexicons. Otherwise, target leakage would make the trees rely too heavily on the lexicon.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, pmod, when, xxhash64

from tallyard.llm.batches import (
    BoundedCache,
    TextFunction,
    to_list_array,
    map_texts,
    encode_utf8,
)
from tallyard.llm.lexicon import (
    INSULTS,
    SECOND_PERSON,
    Lexicon,
    normalize_word,
    learn_lexicons,
    get_stems,
    deobfuscate_word,
)
from tallyard.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

# Boolean word-level features, one bit each.
WORD_FEATURES = (
    "insult",
    "sure_word",
    "sure_stem",
    "likely_term",
    "second_person",
    "capitals",
    "punctuation",
    "disguised",
)

FEATURES = (
    *[f"{feature}_rate" for feature in WORD_FEATURES],
    "listed_rate",
    "listed_words",
    "addressed_share",
    "disguised_listed_share",
    "words",
)

_NUM_FOLDS = 5
_CONTEXT_WINDOW_WORDS = 3
_TREE_PARAMS = {
    "maxDepth": 3,
    "maxBins": 128,
    "stepSize": 0.2,
    "minInstancesPerNode": 3,
    "seed": 0,
}


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted scorer. If the training data lacks a class, it has no trees and scores every text as ``toxic_share``."""

    toxic_share: float
    lexicon: Lexicon = Lexicon()
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(
        self, docs: DataFrame, *, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return ``doc_id`` and ``score``, the probability that the text is toxic, for each input row.

        The score depends only on the text, and null is scored as an empty string. Null ids and duplicate rows pass
        through, other columns are ignored, and empty input produces an empty result. No shuffle is required.
        """
        texts = docs.select(col(key).alias("doc_id"), encode_utf8(text))
        if self.trees is None:
            return texts.select("doc_id", lit(self.toxic_share).alias("score"))
        raw_scores = _with_raw_scores(self.trees, _with_features(texts, self.lexicon))
        return self.calibration.transform(raw_scores.select("doc_id", "raw")).select(
            "doc_id", "score"
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    max_rows: int = 10_000,
    trees: int = 20,
) -> ToxicityModel:
    """Fit a model on at most ``max_rows`` labelled documents, sampled by a hash of their id.

    One fifth of the texts is held out from tree training for calibration. Rows with a null label or id are ignored.
    Texts are deduplicated and count as toxic if any of their labels is 1. Null text is treated as empty, and texts and
    words are never truncated. Other columns of both tables are ignored. If either table is empty, every score is 0.
    """
    valid_labels = (
        labels.select(key, (col(label).cast("int") == 1).cast("int"))
        .toDF("doc_id", "label")
        .dropna()
    )
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_rows)
    )
    labelled = docs.select(col(key).alias("doc_id"), encode_utf8(text)).join(
        broadcast(sampled_labels), "doc_id"
    )
    deduplicated = labelled.groupBy("text").agg(F.max("label").alias("label"))
    examples = materialize(
        deduplicated.withColumn("fold", pmod(xxhash64("text"), _NUM_FOLDS))
    )

    is_train = col("fold") > 0
    toxic_share, train_toxic_share = examples.agg(
        avg("label"), avg(when(is_train, col("label")))
    ).first()
    if train_toxic_share in (None, 0, 1):
        return ToxicityModel(toxic_share or 0.0)

    *out_of_fold_lexicons, lexicon = learn_lexicons(examples, _NUM_FOLDS)
    folds = [
        _with_features(examples.filter(col("fold") == fold), fold_lexicon)
        for fold, fold_lexicon in enumerate(out_of_fold_lexicons)
    ]
    # Use few partitions, since the sample is bounded and boosting makes many passes over it.
    features_df = materialize(
        reduce(DataFrame.union, folds).repartition(2).sortWithinPartitions("features")
    )
    classifier = GBTClassifier(featuresCol="vector", maxIter=trees, **_TREE_PARAMS)
    gbt_model = classifier.fit(
        features_df.filter(is_train).withColumn("vector", array_to_vector("features"))
    )

    # Anchor rows at 0 and 1 make the calibration curve span the full range even if the holdout set lacks a class.
    anchors = docs.sparkSession.range(2, numPartitions=1).select(
        col("id").cast("double").alias("raw"), col("id")
    )
    calibration_df = (
        _with_raw_scores(gbt_model, features_df.filter(~is_train))
        .select("raw", "label")
        .union(anchors)
    )
    calibration = IsotonicRegression(featuresCol="raw", predictionCol="score").fit(
        calibration_df
    )
    return ToxicityModel(toxic_share, lexicon, gbt_model, calibration)


def word_traits(written: bytes, lexicon: Lexicon) -> int:
    """Return a word's ``WORD_FEATURES`` as a one-byte bitmask, least significant bit first."""
    token = written.decode(errors="replace")
    normalized = normalize_word(token)
    word = deobfuscate_word(normalized)
    stems = get_stems(word)
    return (
        (word in INSULTS)
        | (word in lexicon.sure) << 1
        | (not lexicon.sure.isdisjoint(stems)) << 2
        | (word in lexicon.likely or not lexicon.likely.isdisjoint(stems)) << 3
        | (word in SECOND_PERSON) << 4
        | (len(normalized) > 1 and token.isupper()) << 5
        | token.endswith(("!", "?")) << 6
        | (word != normalized or "*" in normalized) << 7
    )


def extract_text_features(word_flags: bytes) -> np.ndarray:
    """Compute a text's ``FEATURES`` from its per-word feature bitmasks, given in word order."""
    if not word_flags:
        return np.zeros(len(FEATURES))
    bits = np.unpackbits(
        np.frombuffer(word_flags, np.uint8)[None], axis=0, bitorder="little"
    )
    insult, sure_word, sure_stem, _, second_person, _, _, obfuscated = bits
    match_indices = np.flatnonzero(insult | sure_word | sure_stem)
    pronoun_indices = np.flatnonzero(second_person)
    is_near_pronoun = pronoun_indices.searchsorted(
        match_indices - _CONTEXT_WINDOW_WORDS
    ) < pronoun_indices.searchsorted(match_indices + _CONTEXT_WINDOW_WORDS, "right")
    shares = [
        np.count_nonzero(mask) / max(len(match_indices), 1)
        for mask in (is_near_pronoun, obfuscated[match_indices])
    ]
    return np.array(
        [
            *bits.sum(axis=1) / len(word_flags),
            len(match_indices) / len(word_flags),
            len(match_indices),
            *shares,
            len(word_flags),
        ]
    )


def _with_features(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    def make_feature_extractor() -> TextFunction:
        get_word_flags = BoundedCache(partial(word_traits, lexicon=lexicon)).__getitem__

        def extract_features(batch: Sequence[bytes]) -> list[pa.Array]:
            return [
                to_list_array(
                    [
                        extract_text_features(bytes(map(get_word_flags, text.split())))
                        for text in batch
                    ]
                )
            ]

        return extract_features

    return map_texts(texts, make_feature_extractor, "features array<double>")


def _with_raw_scores(
    trees: GBTClassificationModel, features_df: DataFrame
) -> DataFrame:
    scored = trees.transform(
        features_df.withColumn("vector", array_to_vector("features"))
    )
    return scored.withColumn("raw", vector_to_array("probability")[1])
