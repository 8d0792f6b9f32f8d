"""End-to-end tests that chain the corpus CLI commands on synthetic pages and documents."""

import os

import pytest

from marketflow.llm.commands import main
from tests.builders import rows, table
from tests.llm.corpus import make_pages_df, prose


@pytest.fixture
def run(spark, tmp_path):
    """Provide a command runner that expands @ to tmp_path and returns the last argument, the output path."""

    def run_command(command):
        args = [arg.replace("@", str(tmp_path)) for arg in command.split()]
        main(args)
        return args[-1]

    return run_command


def test_converts_pages_to_clean_training_sequences(spark, tmp_path, run):
    shared_text = prose(1, 40)
    unique_text = prose(2, 90)
    question = prose(3, 20)
    texts = enumerate(
        [shared_text, shared_text, f"{unique_text}|{shared_text}", question]
    )
    pages = [
        (n, f"http://a.example/{n}", f"<nav>Home</nav><article>{text}</article>")
        for n, text in texts
    ]
    make_pages_df(spark, pages).write.parquet(f"{tmp_path}/pages")
    table(spark, "item_id bigint, text string", [(1, question)]).write.parquet(
        f"{tmp_path}/benchmark"
    )

    run("extract-text --pages @/pages --output @/texts")
    run("drop-near-duplicates --documents @/texts --output @/distinct")
    run("remove-repeats --documents @/distinct --min-bytes 100 --output @/unrepeated")
    clean_path = run(
        "decontaminate --documents @/unrepeated --benchmark @/benchmark --output @/clean"
    )
    assert rows(spark.read.parquet(f"{tmp_path}/distinct"), "doc_id") == [
        (0,),
        (2,),
        (3,),
    ]
    assert rows(spark.read.parquet(clean_path), "doc_id", "text") == [
        (0, shared_text),
        (2, f"{unique_text}|"),
    ]

    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    packed_path = run(
        f"pack --documents @/clean --tokenizer {tokenizer_path} --end-id 50256 --output @/packed"
    )
    (sequence,) = spark.read.parquet(packed_path).collect()
    assert [piece.doc_id for piece in sequence.pieces] == [2, 0]
    assert sequence.ids.endswith((50256).to_bytes(4, "little"))


def test_warc_round_trip_returns_page_in_chunks(spark, tmp_path, run):
    make_pages_df(spark, [(1, "u", "abcde")]).write.parquet(f"{tmp_path}/pages")
    run("write-warc --pages @/pages --output @/archives")
    chunks_df = spark.read.parquet(
        run("read-warc --archives @/archives --chunk-bytes 3 --output @/chunks")
    )
    assert rows(chunks_df, "chunk_no", "data") == [(0, b"abc"), (1, b"de")]


def test_documents_are_classified_fingerprinted_and_sharded(spark, tmp_path, run):
    # The repeated nonsense word is a placeholder for toxic text.
    docs = [(n, prose(1, 50) if n < 2 else "GRUMPOX!!! " * 20, 100) for n in range(4)]
    table(spark, "doc_id bigint, text string, size int", docs).write.parquet(
        f"{tmp_path}/docs"
    )
    table(spark, "doc_id bigint, quality int", [(0, 1), (2, 0)]).write.parquet(
        f"{tmp_path}/labels"
    )
    table(spark, "doc_id bigint", [(2,)]).write.parquet(f"{tmp_path}/toxic")

    filtered_path = run(
        "filter-quality --documents @/docs --labels @/labels --threshold 0.6 --output @/good"
    )
    assert rows(spark.read.parquet(filtered_path), "doc_id") == [(0,), (1,)]
    scored_path = run(
        "score-toxicity --documents @/docs --toxic-ids @/toxic --prior 0.5 --output @/scored"
    )
    assert rows(spark.read.parquet(scored_path).filter("score > 0.5"), "doc_id") == [
        (2,),
        (3,),
    ]
    fingerprints_path = run("fingerprint --documents @/docs --output @/prints")
    assert rows(spark.read.parquet(fingerprints_path), "n_neighbours") == [(1,)] * 4
    shards_path = run(
        "shard --documents @/docs --dimensions doc_id --size size --target-bytes 200 --output @/shards"
    )
    assert rows(spark.read.parquet(shards_path), "doc_id", "shard") == [
        (0, 0),
        (1, 0),
        (2, 1),
        (3, 1),
    ]
