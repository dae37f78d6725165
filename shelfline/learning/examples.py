"""What the models share: the split into roles, and evidence as vectors."""

from pyspark.ml import Estimator, Model
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    lit,
    lower,
    percentile,
    pmod,
    regexp_extract_all,
    when,
)

from shelfline.functions.text import ColumnOrName, fold_or_empty, null_to_empty
from shelfline.storage.scratch import create_session_folder, stash

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"
HOLDOUT_FRACTION = 0.2
HASH_BUCKETS = 1000

# Tokens are hashed to this many features, which bounds a model's size whatever the size of the catalog.
NUM_FEATURES = 1 << 15


def get_training_rows(examples: DataFrame) -> DataFrame:
    """The only rows that a model may learn from."""
    return examples.filter(col("role") == TRAIN)


def tokenize_text(text: ColumnOrName) -> Column:
    """The lower-case words and numbers of a text. ``15lb`` gives ``15`` and ``lb``."""
    return regexp_extract_all(
        lower(null_to_empty(text)), lit(r"\p{L}[\p{L}']*|\p{N}+"), 0
    )


def tokenize_categoricals(**values: ColumnOrName) -> Column:
    """One token for each named categorical value."""
    return array(
        *(
            concat(lit(f"{name}="), fold_or_empty(value))
            for name, value in values.items()
        )
    )


def build_vectorizer(features: int = NUM_FEATURES) -> HashingTF:
    """Turns ``tokens`` into ``features``. Every token counts, however rare."""
    return HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=features, binary=True
    )


def fit(estimator: Estimator, rows: DataFrame) -> Model:
    """Fit a model, save it to the shared scratch folder, and return the saved one.

    A freshly fitted model holds a training summary, and with it the session, which cannot always be
    sent to the executors that apply the model.
    """
    model = estimator.fit(rows)
    path = f"{create_session_folder(rows.sparkSession)}/model"
    model.save(path)
    return type(model).load(path)


def prepare_examples(examples: DataFrame, key: str, label: str = "label") -> DataFrame:
    """Compute the examples once, and add each one's ``role`` and the ``features`` of its ``tokens``.

    The labelled rows whose keys have the lowest hashes are held out. That is blind to the labels,
    gives the right share even of a few rows, and hardly changes as the catalog grows.
    """
    examples = stash(examples)
    is_labelled = col(label).isNotNull()
    draw = pmod(F.hash(key), lit(HASH_BUCKETS))
    cut_off = (
        examples.filter(is_labelled).agg(percentile(draw, HOLDOUT_FRACTION)).first()[0]
    )
    examples = examples.withColumn(
        "role",
        when(~is_labelled, UNLABELLED).when(draw < cut_off, TEST).otherwise(TRAIN),
    )
    return build_vectorizer().transform(examples)
