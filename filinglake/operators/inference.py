"""Batch inference with a user-supplied model. A request that fails or hangs affects only its own row."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filinglake.operators.counts import Counts
from filinglake.operators.joins import join_dimension
from filinglake.operators.model_process import (
    TIMEOUT_ERROR_PREFIX,
    ModelProcess,
    InferenceResult,
    UnreadableInput,
)
from filinglake.operators.rows import repartition_for_compute
from filinglake.session import materialize

# Maximum number of partial answers in one merge request.
MAX_ANSWERS_PER_REQUEST = 32

# Approximate number of requests one task builds for a key, regardless of how many texts the key has.
_REQUESTS_PER_SLOT = 8


@dataclass(frozen=True)
class BatchModel:
    """A model that processes a batch of requests in one call.

    ``load`` runs once per Python worker. It returns a function that maps a list of up to ``batch_size`` requests to one
    answer each, any of which may be an exception. If a call raises, crashes or exceeds ``time_limit`` seconds, its
    requests are retried individually. Each gets up to ``attempts`` attempts, but is not retried if it times out.
    """

    load: Callable[[], Callable[[list], Sequence[str | Exception]]]
    batch_size: int = 16
    time_limit: float = 300
    attempts: int = 3
    load_limit: float = 1800
    name: str = field(default_factory=lambda: uuid.uuid4().hex)

    def __post_init__(self):
        settings = self.batch_size, self.attempts, self.time_limit, self.load_limit
        if not all(0 < setting < 2_000_000 for setting in settings):
            raise ValueError(
                "a model's batch size, attempts and time limits must lie between 0 and two million"
            )

    @classmethod
    def of(
        cls, model: "TextModel | PdfReader", time_limit: float | None = None
    ) -> "BatchModel":
        """Coerce ``model`` to a BatchModel, optionally overriding its time limit. Plain functions get batch size 1."""
        if not isinstance(model, cls) and not callable(model):
            raise ValueError(
                f"a model must be a function or a BatchModel, not {model!r}"
            )
        batch_model = (
            model
            if isinstance(model, cls)
            else cls(lambda: lambda requests: map(model, requests), batch_size=1)
        )
        return (
            batch_model
            if time_limit is None
            else replace(batch_model, time_limit=time_limit)
        )


# A TextModel maps a request to an answer, and a PdfReader maps PDF bytes to text. Both are pickled for the executors.
TextModel = BatchModel | Callable[[str], str]
PdfReader = BatchModel | Callable[[bytes], str]


def run_inference(
    df: DataFrame, model: TextModel | PdfReader, may_be_empty: bool = False
) -> DataFrame:
    """Replace the ``request`` column with the model's ``answer`` or an ``error``. Both are null for a null request.

    Repartition the input evenly first. The model may be nondeterministic, so evaluate the result only once.
    """
    model, passthrough_cols = BatchModel.of(model), [
        name for name in df.columns if name != "request"
    ]
    schema = df.select(
        *passthrough_cols,
        *(F.lit(None).cast("string").alias(name) for name in ("answer", "error")),
    ).schema

    def infer_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        process = ModelProcess.of_worker(model.name, model.load, model.load_limit)
        for batch in batches:
            answers = [None] * len(batch)
            errors = [None] * len(batch)
            indexed_requests = (
                (i, request.as_py())
                for i, request in enumerate(batch["request"])
                if request.is_valid
            )
            for request_batch in batched(indexed_requests, model.batch_size):
                indices, requests = zip(*request_batch)
                for i, result in zip(
                    indices,
                    _infer_with_retries(process, model, list(requests), may_be_empty),
                ):
                    answers[i], errors[i] = result
            output_batch = batch.select(passthrough_cols).append_column(
                "answer", pa.array(answers, pa.string())
            )
            yield output_batch.append_column("error", pa.array(errors, pa.string()))

    return df.mapInArrow(infer_partition, schema)


def is_unreadable(error_col: str) -> Column:
    """Return whether the error indicates that the model rejected its input as unreadable."""
    return F.col(error_col).startswith(f"{UnreadableInput.__name__}(")


def run_chunked_inference(
    texts_df: DataFrame,
    key_cols: Sequence[str],
    headers: tuple[Column, Column],
    model: BatchModel,
    limit: int,
    size_bytes: int,
) -> tuple[DataFrame, int]:
    """Return one ``answer`` or ``error`` per key, covering all its texts, and the answers' approximate size in bytes.

    ``texts_df`` is materialized, is about ``size_bytes`` in size and has the key columns, an ordering column ``place``
    and a ``text``. Each request starts with the first header and is filled until its texts reach ``limit`` characters.
    If a key needs multiple requests, their answers are merged using the second header.
    """
    length = F.length("text")
    salt_counts_df = texts_df.groupBy(*key_cols).agg(
        F.ceil(F.sum(length + 1) / (limit * _REQUESTS_PER_SLOT)).alias("lanes")
    )
    # Only the few keys with a lot of text need multiple salts, so the counts can be joined without shuffling the texts.
    salted_df = join_dimension(
        texts_df.dropna(subset=key_cols),
        salt_counts_df.filter("lanes > 1"),
        key_cols,
        "left",
        "place",
    ).fillna(1, "lanes")
    salted_df = salted_df.withColumn(
        "lane", F.pmod(F.xxhash64("place"), F.col("lanes"))
    )
    salt_window = (
        Window.partitionBy(*key_cols, "lane")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    chunk_id = F.floor((F.sum(length).over(salt_window) - length) / limit) * F.col(
        "lanes"
    ) + F.col("lane")
    chunks = (
        repartition_for_compute(salted_df, *key_cols, "lane", size=size_bytes)
        .withColumn("part", chunk_id)
        .groupBy(*key_cols, "lane", "part")
    )
    requests_df = chunks.agg(
        F.concat_ws("\n\n", headers[0], _collect_ordered("text")).alias("request")
    )

    counts = Counts(places=F.max("place") + 1, size=F.sum(F.octet_length("answer")))
    answers_df = materialize(
        run_inference(
            requests_df.select(*key_cols, F.col("part").alias("place"), "request"),
            model,
        ),
        counts,
    )
    size_bytes = counts["size"] or 0
    return (
        merge_answers(
            answers_df, key_cols, headers[1], model, counts["places"] or 0, size_bytes
        ),
        size_bytes,
    )


def merge_answers(
    answers_df: DataFrame,
    key_cols: Sequence[str],
    header: Column,
    model: BatchModel,
    num_positions: int,
    size_bytes: int,
) -> DataFrame:
    """Use the model to merge each key's answers into one, as an ordered tree reduction with bounded fan-in.

    Each row has a ``place`` that is unique within its key and less than ``num_positions``, and an ``answer`` or an
    ``error``. The rows total about ``size_bytes``. An error fails its key and skips further calls for it. A single
    answer is passed through without a model call.
    """
    while num_positions > 1:
        blocks_df = answers_df.withColumn(
            "block", F.floor(F.col("place") / MAX_ANSWERS_PER_REQUEST)
        )
        worst_error = F.max(F.struct(is_unreadable("error"), "error"))["error"].alias(
            "worst"
        )
        grouped = repartition_for_compute(
            blocks_df, *key_cols, "block", size=size_bytes
        ).groupBy(*key_cols, "block")
        grouped = grouped.agg(_collect_ordered("answer").alias("texts"), worst_error)
        request = F.when(
            F.expr("worst IS NULL AND size(texts) > 1"),
            F.concat_ws("\n\n", header, "texts"),
        )
        single_answer = F.expr("if(size(texts) = 1, texts[0], NULL) AS lone")
        answers_df = run_inference(
            grouped.select(
                *key_cols, "block", "worst", single_answer, request.alias("request")
            ),
            model,
        ).selectExpr(
            *key_cols,
            "block AS place",
            "coalesce(lone, answer) AS answer",
            "coalesce(worst, error) AS error",
        )
        num_positions = -(-num_positions // MAX_ANSWERS_PER_REQUEST)
    return answers_df.select(*key_cols, "answer", "error")


def _collect_ordered(text_col: str) -> Column:
    return F.sort_array(F.collect_list(F.struct("place", text_col)))[text_col]


def _infer_with_retries(
    process: ModelProcess,
    model: BatchModel,
    requests: list,
    may_be_empty: bool,
    attempt: int = 1,
) -> list[InferenceResult]:
    """Return one result per request, retrying failures that may be transient or caused by another request."""
    response = process.call(requests, model.time_limit)
    if isinstance(response, str) and len(requests) > 1:
        return [
            _infer_with_retries(process, model, [request], may_be_empty)[0]
            for request in requests
        ]
    results = []
    for request, (answer, error) in zip(
        requests, [(None, response)] if isinstance(response, str) else response
    ):
        if error is None and (answer is None or not (may_be_empty or answer.strip())):
            answer = None
            error = "the model gave an empty answer"
        if (
            error
            and attempt < model.attempts
            and not error.startswith((TIMEOUT_ERROR_PREFIX, UnreadableInput.__name__))
        ):
            [(answer, error)] = _infer_with_retries(
                process, model, [request], may_be_empty, attempt + 1
            )
        results.append((answer, error))
    return results
