"""Helpers for building small test corpora. All text is synthetic."""

import os
import random
import re
from functools import cache

from tokenizers import Tokenizer

from lotgauge.operators.reshape import create_local_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

SYLLABLES = {
    "ka": "ka ki ku ra ri ta to na mo shi",
    "zu": "zü brä sch pf ung ein ach tz ge ver",
    "el": "λα μο νε τι κο",
}

# Edge cases for word splitting: only ASCII whitespace separates words.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    " two\x0bwords ",
    "no\xa0break or\x1c\x85",
    "\x00 😀 É",
    "\n\nx\n",
]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@cache
def _tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )


def token_ids(text):
    """Return the production token IDs for the full text by calling the tokenizer directly."""
    return [*_tokenizer().encode(text or "", add_special_tokens=False).ids, 2]


def generate_text(seed, num_words, lang="ka"):
    rng = random.Random(seed)
    syllables = SYLLABLES[lang].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def documents(spark, rows):
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    return create_local_df(
        spark, [(*row, None, None)[:4] for row in rows], DOCUMENTS_SCHEMA
    )


def collect_by_doc_id(df):
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


def embeddings(spark, vectors, element_type="double"):
    """Create a multi-partition embeddings DataFrame with ``vec_id`` starting at 0."""
    return create_local_df(
        spark, enumerate(vectors), f"vec_id long, embedding array<{element_type}>"
    ).repartition(3)


def write_data_dir(data_dir, **tables):
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)
