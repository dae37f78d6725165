"""Run one corpus operator on a Parquet table. The output must be a new path; nothing is written over."""

import argparse
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfline.llm import language_model, quality, simhash
from shelfline.llm.chat import format_chats
from shelfline.llm.embedding_dedup import find_similar_vectors
from shelfline.llm.exact_dedup import drop_exact_duplicates
from shelfline.llm.html_extraction import extract_main_text
from shelfline.llm.licenses import scan_licenses
from shelfline.llm.mixing import mix_documents
from shelfline.llm.tokenization import decode_documents, encode_documents
from shelfline.session import build_session
from shelfline.storage import folders

# A handler returns the DataFrame to write, or None if it saved a model instead.
Handler = Callable[[DataFrame, Namespace], DataFrame | None]


def source_weight(argument: str) -> tuple[str, float]:
    """Parse a ``source=weight`` argument."""
    source, weight = argument.rsplit("=", 1)
    return source, float(weight)


OPTIONS = {
    "input": {"help": "the Parquet table to read"},
    "output": {"help": "a new path for the result"},
    "--labels": {
        "required": True,
        "help": "a Parquet table of doc_id and quality, 0 or 1",
    },
    "--model": {"required": True, "help": "the stored model"},
    "--threshold": {
        "type": float,
        "default": quality.QUALITY_THRESHOLD,
        "help": "the lowest score that stays",
    },
    "--order": {
        "type": int,
        "default": language_model.ORDER,
        "help": "bytes of context, from 2 to 6",
    },
    "--radius": {
        "type": int,
        "default": simhash.RADIUS,
        "help": "the most bits in which near copies differ",
    },
    "--cosine": {
        "type": float,
        "default": 0.9,
        "help": "the lowest cosine that links two vectors",
    },
    "--weights": {
        "type": source_weight,
        "nargs": "+",
        "required": True,
        "help": "such as web=3 books=1",
    },
    "--budget-share": {
        "type": float,
        "default": 1.0,
        "help": "the size of the mix, as a share of all words",
    },
    "--max-epochs": {
        "type": int,
        "default": 1,
        "help": "the most times that a document is taken",
    },
    "--seed": {"type": int, "default": 0, "help": "another seed draws other documents"},
}
COMMANDS: dict[str, tuple[Handler, Sequence[str]]] = {}


def command(name: str, *options: str) -> Callable[[Handler], Handler]:
    """Register a handler as subcommand ``name``, accepting ``options`` in addition to input and output."""

    def register(handler: Handler) -> Handler:
        COMMANDS[name] = handler, ("input", "output", *options)
        return handler

    return register


@command("extract-html")
def _extract_html(pages: DataFrame, options: Namespace) -> DataFrame:
    """Extract the article of each (page_id, url, html)."""
    return extract_main_text(pages)


@command("train-quality", "--labels", "--seed")
def _train_quality(docs: DataFrame, options: Namespace) -> None:
    """Fit the quality classifier to labelled documents, and store it."""
    model = quality.train_quality_model(
        docs, docs.sparkSession.read.parquet(options.labels), seed=options.seed
    )
    quality.save_quality_model(docs.sparkSession, model, options.output)


@command("filter-quality", "--model", "--threshold")
def _filter_quality(docs: DataFrame, options: Namespace) -> DataFrame:
    """Keep the documents that a stored classifier accepts."""
    model = quality.load_quality_model(docs.sparkSession, options.model)
    return quality.drop_low_quality(docs, model, options.threshold)


@command("scan-licenses")
def _scan_licenses(docs: DataFrame, options: Namespace) -> DataFrame:
    """List the license statements of each document."""
    return scan_licenses(docs)


@command("train-lm", "--order")
def _train_lm(docs: DataFrame, options: Namespace) -> None:
    """Count a language model of all the documents, and store it."""
    language_model.save_language_model(
        language_model.train_language_model(docs, options.order), options.output
    )


@command("score-lm", "--model")
def _score_lm(docs: DataFrame, options: Namespace) -> DataFrame:
    """Score each document under a stored language model."""
    return language_model.score_documents(
        docs, language_model.load_language_model(docs.sparkSession, options.model)
    )


@command("dedup-exact")
def _dedup_exact(docs: DataFrame, options: Namespace) -> DataFrame:
    """Keep one document of each text."""
    return drop_exact_duplicates(docs)


@command("dedup-simhash", "--radius")
def _dedup_simhash(docs: DataFrame, options: Namespace) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_duplicates(docs, radius=options.radius)


@command("link-embeddings", "--cosine")
def _link_embeddings(embeddings: DataFrame, options: Namespace) -> DataFrame:
    """Group the (vec_id, embedding) rows that are near copies."""
    return find_similar_vectors(embeddings, options.cosine)


@command("mix", "--weights", "--budget-share", "--max-epochs", "--seed")
def _mix(docs: DataFrame, options: Namespace) -> DataFrame:
    """Take whole documents so that the sources meet their weights."""
    weights = docs.sparkSession.createDataFrame(
        options.weights, "source string, weight double"
    )
    return mix_documents(
        docs, weights, options.budget_share, options.max_epochs, options.seed
    )


@command("format-chats")
def _format_chats(events: DataFrame, options: Namespace) -> DataFrame:
    """Fold an event log into conversations, and render them with their loss spans."""
    return format_chats(events)


@command("encode", "--model")
def _encode(docs: DataFrame, options: Namespace) -> DataFrame:
    """Give each document its SentencePiece ids and their byte spans."""
    return encode_documents(docs, options.model)


@command("decode", "--model")
def _decode(encoded: DataFrame, options: Namespace) -> DataFrame:
    """Turn SentencePiece ids back into texts."""
    return decode_documents(encoded, options.model)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    parser = argparse.ArgumentParser(
        prog="python -m shelfline.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    options = parser.parse_args(argv)

    spark = spark or build_session()
    # Fail fast: Spark also rejects an existing path, but only after the work is done.
    if folders.exists(spark, options.output):
        parser.error(f"{options.output} exists already")
    result = options.handler(spark.read.parquet(options.input), options)
    if result is not None:
        result.write.parquet(options.output)
