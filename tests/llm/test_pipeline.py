"""Every stage of the corpus pipeline over odd and empty documents made up for the test."""

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, row long, runs int"


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """A folder with a benchmark of two items."""
    folder = str(tmp_path_factory.mktemp("tables"))
    items = [(1, " ".join(f"item{i}" for i in range(30))), (2, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def odd_rows():
    rng = random.Random(3)
    prose = lambda n: " ".join(f"w{rng.randrange(4000)}" for _ in range(n))
    passage = prose(60)
    texts = [prose(80) for _ in range(6)]
    texts += [texts[0], f"{prose(90)} {passage} {prose(90)}", f"{prose(90)} {passage} {prose(90)}",
              f"{prose(60)} {' '.join(f'item{i}' for i in range(30))} {prose(60)}", None, "", "too short", prose(20_000)]
    rows = [(i, t, "en", "s", len(t or ""), 1, 2) for i, t in enumerate(texts)]
    return [*rows, rows[2], (None, texts[3], None, None, None, None, None), (None,) * 7]


def test_each_stage_takes_effect_and_keeps_the_columns(spark, data_dir):
    docs = spark.createDataFrame(odd_rows(), COLUMNS)
    left = {}
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        docs = corpus_pipeline.stored(stage(spark, docs, data_dir), "stage")
        left[name] = docs.collect()
        assert name == "packing" or docs.columns == columns
    ids = {name: {r.doc_id for r in rows} for name, rows in left.items()}
    assert not ids["quality rules"] & {10, 11, 12} and {0, 1, 2, 7, 8, 9, 13} <= ids["quality rules"]
    assert len({0, 6} & ids["near duplicates"]) == 1 and {1, 7, 8, 9, 13} <= ids["near duplicates"]
    cut = {r.doc_id: r for r in left["repeated passages"]}
    assert len(cut[7].text.split()) == 240 and len(cut[8].text.split()) == 180 and cut[8].n_chars == len(cut[8].text)
    assert ids["benchmark passages"] == ids["repeated passages"] - {9}
    assert ids["packing"] == ids["benchmark passages"]


@pytest.mark.parametrize("columns", [COLUMNS, "doc_id long, text string, lang string, source string"])
def test_stages_take_empty_tables_with_or_without_more_columns(spark, data_dir, columns):
    docs = spark.createDataFrame([], columns)
    for _, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, data_dir), "stage")
        assert docs.count() == 0
