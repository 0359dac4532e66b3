from collections import Counter

from pyspark.sql import functions as F

from lotgauge.llm.queries import production_mix
from lotgauge.llm.text import word_count
from tests.llm.corpus import documents, generate_text, words_of


def test_mixed_row_counts_match_schedule(spark, capsys):
    rows = [
        (i, generate_text(i, i % 9), None, ["a", "b", "b", "c", None][i % 5])
        for i in range(200)
    ]
    rows += [
        *rows[:20],
        (7, "shares an id", None, "a"),
        (None, "no id", None, "a"),
        (300, None, None, "a"),
    ]
    docs = documents(spark, rows).withColumns(
        {name: F.lit("clash") for name in ("queue", "epoch", "row", "size")}
    )
    mix = production_mix(docs)
    mixed_df = mix.apply_to(docs, word_count("text"))
    mixed_df.explain()
    # Four plan branches read the text column, and each must use at most one Python worker.
    assert capsys.readouterr().out.count("ArrowEvalPython") <= 4
    actual = Counter(
        (row.doc_id, row.source, len(words_of(row.text))) for row in mixed_df.collect()
    )
    assert actual == Counter(
        map(tuple, mix.schedule().select("doc_id", "source", "size").collect())
    )
    assert mixed_df.columns == docs.columns and set(actual.values()) == {1, 2}
