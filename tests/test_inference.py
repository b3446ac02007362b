"""Test batch inference and the chunking of filing text into passages. Models are stubs and the text is synthetic."""

import os
import re
import uuid
from random import Random

import pytest
from pyspark.errors import PythonException

from filinglake import BatchModel, Lake, UnreadableInput
from filinglake.functions import pdf as pdfs
from filinglake.jobs.pdfs import split_prose
from filinglake.jobs.texts import analyse_filings
from filinglake.operators.inference import run_inference
from tests.build import read_folder_contents, pdf, write_files
from tests.compare import values


def asked(spark, model, requests: list) -> list[tuple]:
    requests_df = spark.createDataFrame(
        list(enumerate(requests)), "no int, request string"
    ).coalesce(1)
    return [
        tuple(row)[1:] for row in sorted(run_inference(requests_df, model).collect())
    ]


def test_model_is_loaded_once_per_worker_and_requests_are_batched(spark):
    def load_model():
        instance_id = uuid.uuid4().hex
        return lambda requests: [f"{os.getppid()} {instance_id} {len(requests)}"] * len(
            requests
        )

    requests_df = spark.range(0, 1000, numPartitions=100).selectExpr(
        "id", "string(id) AS request"
    )
    responses = [
        row.answer.split()
        for row in run_inference(
            requests_df, BatchModel(load_model, batch_size=4)
        ).collect()
    ]
    worker_pids, instance_ids, batch_sizes = map(set, zip(*responses))
    assert len(instance_ids) == len(worker_pids) < 100 and batch_sizes == {"4", "2"}


def test_timeouts_crashes_and_errors_are_isolated_per_request(spark):
    def predict(request):
        if request == "hangs":
            # Catastrophic backtracking hangs this match without returning control to the interpreter.
            re.fullmatch("(a+)+b", "a" * 80)
        if request == "crashes":
            os._exit(1)
        if request == "raises":
            raise KeyError(request)
        return UnreadableInput("smudged") if request == "smudged" else request.upper()

    model = BatchModel(
        lambda: lambda requests: list(map(predict, requests)),
        batch_size=4,
        time_limit=2,
    )
    assert asked(
        spark,
        model,
        ["a", "hangs", None, "b", "crashes", "raises", "c", "smudged", "d"],
    ) == [
        ("A", None),
        (None, "the model gave no answer within 2 s"),
        (None, None),
        ("B", None),
        (None, "the model's process ended"),
        (None, "KeyError('raises')"),
        ("C", None),
        (None, "UnreadableInput('smudged')"),
        ("D", None),
    ]


def test_missing_response_does_not_misalign_batch(spark):
    model = BatchModel(
        lambda: lambda requests: [
            request for request in requests if request != "skipped"
        ]
    )
    assert [response for response, _ in asked(spark, model, ["a", "skipped", "b"])] == [
        "a",
        None,
        "b",
    ]


def test_model_load_error_fails_job(spark):
    with pytest.raises(PythonException, match="could not be loaded"):
        asked(spark, BatchModel(lambda: 1 / 0), ["a"])
    with pytest.raises(ValueError):
        BatchModel.of(str.upper, time_limit=0)


@pytest.mark.parametrize("limit", [1, 7, 40])
def test_chunk_text_matches_reference_implementation(spark, limit):
    def chunk_in_python(remaining):
        while remaining:
            size = remaining.rfind("\n", 0, limit) + 1 or limit
            yield remaining[:size]
            remaining = remaining[size:]

    rng = Random(limit)
    texts = [
        "",
        *("".join(rng.choices("aaé 😀\r\n", k=size)) + "\n" for size in range(150)),
    ]
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    actual = dict(df.select("text", pdfs.chunk_text("text", limit)).collect())
    assert actual == {text: list(chunk_in_python(text)) for text in texts}


def test_split_prose_unescapes_text_and_records_rejected_pdfs(spark, tmp_path):
    files = {
        "A_A_1.pdf": pdf(r"caf\351 \(1\)\t\\n\q\0611\7", "", "one \\\r\nline (kept)"),
        "BB_2.pdf": pdf(),
        "CC_3.pdf": pdf("Cut off.")[:-7],
        "DD_4.pdf": "<html>" * 20,
        "EE_5.pdf": "%PDF- (a) Tj %%EOF",
        "tmp/FF_6.pdf": pdf("Not a filing's."),
    }
    lake = Lake(
        spark,
        write_files(
            tmp_path,
            {f"bucket/sec-pdf/{name}": content for name, content in files.items()},
        ),
    )
    result = split_prose(lake, passage_chars=20)
    assert values(result.rows, *result.rows.columns) == [
        ("A_A", "1", 1, 2, "café (1)\t\\nq11\a\n\n"),
        ("A_A", "1", 2, 2, "one line (kept)\n"),
    ]
    assert (result.summary["processed"], result.summary["set_aside"]) == (1, 4)
    rejection_reasons = [
        reason
        for _, reason in values(lake.read("unsplit_pdfs"), "object_path", "problem")
    ]
    assert rejection_reasons == ["no_prose", "cut_off", "not_pdf", "too_small"]


def test_long_filing_is_not_truncated_and_passage_failures_are_isolated_per_filing(
    spark, tmp_path
):
    lines = [f"L{i}" for i in range(2000)]
    files = {
        "AA_1.pdf": pdf(*lines),
        "BB_2.pdf": pdf(*lines[:99], "hangs"),
        "CC_3.pdf": pdf("smudged", *lines[:99]),
        "DD_4.pdf": pdf("smudged"),
        "dd_4.pdf": pdf("L7"),
    }
    lake = Lake(
        spark,
        write_files(
            tmp_path,
            {f"bucket/sec-pdf/{name}": content for name, content in files.items()},
        ),
    )

    def echo_lines(requests):
        for request in requests:
            assert (
                len(request.partition("\nFiling:\n")[2]) <= 100
                and request.count("\n\n") <= 32
            )
            while "hangs" in request:
                pass
            yield (
                UnreadableInput()
                if "smudged" in request
                else " ".join(re.findall(r"L\d+", request))
            )

    result = analyse_filings(
        lake, BatchModel(lambda: echo_lines), time_limit=2, passage_chars=100
    )
    statuses = [status for _, status in values(result.rows, "object_path", "status")]
    assert statuses == [
        "success",
        "error_generate",
        "error_generate_bad_pdf",
        "error_generate_bad_pdf",
        "success",
    ]
    analysis_files = read_folder_contents(tmp_path / "bucket/sec-analysis")
    lines_by_file = {
        name: content.decode().splitlines()[7:]
        for name, content in analysis_files.items()
    }
    assert lines_by_file == {"AA_1.txt": [" ".join(lines)], "DD_4.txt": ["L7"]}
