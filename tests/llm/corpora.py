"""Small test corpora. All texts are synthetic."""

import random

import pyarrow as pa

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)
CLASHING_COLUMNS = (
    "doc version row key root fingerprint score found matches n_words contaminated lines blank fresh n_removed "
    "spans kept tokens size epoch weight source_key a.b"
).split()


def corpus(spark, rows, partitions=3):
    """Build a corpus from (doc_id, text[, source]) tuples, with extra columns that collide with the operators' column names."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    extra_columns = [f"'extra' AS `{name}`" for name in CLASHING_COLUMNS]
    return (
        spark.createDataFrame(table)
        .repartition(partitions)
        .selectExpr("*", *extra_columns)
    )


def generate_prose(seed, n_words):
    rng = random.Random(seed)
    syllables = "ka lo mi ne su ra té vo shi ün dal or be qu".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def generate_low_quality_text(seed):
    """Generate prose that is deliberately corrupted in one of four ways."""
    words = generate_prose(seed, 30 + seed % 50).split()
    corrupted_texts = [
        "### ".join(words),
        "!! ".join(words).upper(),
        " | ".join(words),
        " ".join(words[:1] * len(words)),
    ]
    return random.Random(seed).choice(corrupted_texts)


def edge_case_rows(long_text_words=20_000):
    """Return rows covering nulls, blanks, unusual characters, a very long text, a duplicate row and one ID with two texts."""
    return [
        (900, None),
        (901, ""),
        (902, " \n\t\v\f\r "),
        (903, "\0 naïve ΟΔΥΣΣΕΥΣ İstanbul 𝒳😀 東京 no\xa0break\x85 e\u0301 \x1c"),
        (904, generate_prose(904, long_text_words)),
        (905, generate_prose(905, 40)),
        (905, generate_prose(905, 40)),
        (906, generate_prose(906, 40)),
        (906, generate_prose(907, 40)),
        (None, generate_prose(908, 40)),
        (None, None),
        (-5, "one"),
    ]


def sort_distinct_documents(rows):
    """Return the distinct documents sorted by ID, with nulls last."""
    return sorted(
        {row[:2] for row in rows},
        key=lambda row: (row[0] is None, row[0] or 0, row[1] or ""),
    )
