"""Small test corpora. All text is synthetic."""

import random
import re

import pyarrow.parquet as pq

from snaplake.workspace import create_local_df

# Column names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "score spans key row rest start length ids fingerprint component count target signals n_words "
    "kept doc_key text_key copy toxic"
).split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, n_words, vocab_size=5000):
    """Generate sentences of synthetic words mixed with English stop words."""
    rng = random.Random(seed)
    syllables = "ba ke li mo nu ra se ti vo zu ñe ßa".split()

    def make_word(word_id):
        return "".join(
            syllables[word_id // 12**pos % 12] for pos in range(2 + word_id % 3)
        )

    words = [
        (
            rng.choice(["the", "of", "and"])
            if i % 4 == 1
            else make_word(rng.randrange(vocab_size))
        )
        for i in range(n_words)
    ]
    return " ".join(w + "." if i % 12 == 11 else w for i, w in enumerate(words))


def make_edge_case_rows():
    """Return rows with nulls, empty and long texts, unusual whitespace and duplicates.

    The duplicates include repeated texts, repeated IDs and fully identical rows.
    """
    shared_passage = generate_text("shared", 120)
    return [
        (1, generate_text(1, 200)),
        (2, None),
        (3, ""),
        (4, " \t\r\n\x0b\x0c "),
        (5, "One"),
        (6, "ÄB c d 😀 e\x1cf\x85g İ ΣΑΣ é ́x <|endoftext|> it's 1234\x00"),
        (7, generate_text(7, 30_000)),
        (8, f"{generate_text(8, 70)}\n{shared_passage}\n\n{generate_text(80, 70)}"),
        (9, "  " + shared_passage.replace(" ", " \t\n") + " "),
        (10, generate_text(1, 200)),
        (11, generate_text(11, 90)),
        (11, generate_text(11, 90)),
        (12, generate_text(12, 90)),
        (12, f"{generate_text(120, 90)} {shared_passage}"),
        (13, "again " * 400),
        (14, "again " * 70 + "x" * 20_000),
        (None, generate_text("no id", 90)),
        (None, f"{shared_passage} {generate_text('no id either', 60)}"),
        (-(2**62), generate_text("negative", 60)),
        (2**62 + 1, generate_text("large", 60) + "\nline\n \nline\n \nline "),
    ]


def make_labelled_rows():
    """Return documents and labels. Every fourth document has a sentence with a made-up insult."""
    insults = ["grumbok", "grumbiest", "grumbax", "snarf"]
    terms = ["friend" if i % 4 else insults[i // 4 % 4] for i in range(160)]
    texts = [
        f"{generate_text(-i, 48)} You {term}! {generate_text(i + 0.5, 48)}"
        for i, term in enumerate(terms)
    ]
    return list(enumerate(texts)), [
        (i, 1, int(term in insults)) for i, term in enumerate(terms)
    ]


def make_documents_df(spark, rows, with_conflicting_cols=True):
    """Build a documents DataFrame with three partitions, adding `CONFLICTING_COLUMNS` by default."""
    extra_cols = CONFLICTING_COLUMNS if with_conflicting_cols else []
    schema = ", ".join(
        ["doc_id long", "text string", *(f"{name} string" for name in extra_cols)]
    )
    padded_rows = [
        (*row, *[None if i % 2 else "extra"] * len(extra_cols))
        for i, row in enumerate(rows)
    ]
    return create_local_df(spark, padded_rows, schema).repartition(3)


def write_data_dir(spark, data_dir, rows, labels=()):
    """Write documents and (`doc_id`, `quality`, `toxic`) labels to `data_dir` and return its path."""
    make_documents_df(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    schema = "doc_id long, quality int, toxic int"
    create_local_df(spark, labels, schema).write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def read_rows(data_dir, table="documents", columns=("doc_id", "text")):
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def rank(doc_id):
    return float("inf") if doc_id is None else doc_id
