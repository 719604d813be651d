"""Small synthetic corpus tables with many nulls, ties and duplicates."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

INSULTS = ("nitwit", "dolt", "numbskull")
# Extra columns added to every table, named to collide with intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row",
    "size",
    "node",
    "score",
    "slot",
    "identity",
    "count",
    "host",
    "a.b",
    "kept",
)

_TEXT = pa.string()
_LONG = pa.int64()
_INT = pa.int32()
_SCHEMAS = {
    "documents": {
        "doc_id": _LONG,
        "text": _TEXT,
        "lang": _TEXT,
        "source": _TEXT,
        "n_chars": _LONG,
    },
    "labels": {"doc_id": _LONG, "quality": _INT, "toxic": _INT},
    "embeddings": {"vec_id": _LONG, "embedding": pa.list_(pa.float32()), "label": _INT},
    "pages": {"page_id": _LONG, "url": _TEXT, "html": _TEXT},
}
_SYLLABLES = [consonant + vowel for consonant in "bfgklmprstvz" for vowel in "aeiouä"]


def words(rng: random.Random, count: int) -> list[str]:
    """Generate random two-syllable words."""
    return ["".join(rng.choices(_SYLLABLES, k=2)) for _ in range(count)]


def replace_random_words(
    rng: random.Random, original: list[str], num_edits: int
) -> list[str]:
    """Return a copy with ``num_edits`` randomly chosen words replaced."""
    edited = list(original)
    for position in rng.sample(range(len(edited)), num_edits):
        edited[position] = "".join(words(rng, 2))
    return edited


def make_toxic_words(rng: random.Random, count: int) -> list[str]:
    """Generate random words with insults mixed in."""
    tokens = words(rng, count) + rng.choices(INSULTS, k=3 + count // 50)
    rng.shuffle(tokens)
    return tokens


def read_rows(data_dir: str, name: str) -> list[dict]:
    """Read a Parquet table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def write_corpus(folder: Path, **tables: list[tuple]) -> str:
    """Write all corpus tables, leaving those not provided empty."""
    for name, column_types in _SCHEMAS.items():
        extra_columns = dict.fromkeys(CONFLICTING_COLUMNS, "x")
        rows = [
            dict(zip(column_types, row)) | extra_columns for row in tables.get(name, [])
        ]
        schema = pa.schema(column_types | dict.fromkeys(CONFLICTING_COLUMNS, _TEXT))
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def write_edge_case_corpus(folder: Path) -> str:
    """Write all corpus tables with edge-case data."""
    documents, labels = _make_documents(random.Random(0))
    return write_corpus(
        folder,
        documents=documents,
        labels=labels,
        embeddings=_make_embeddings(),
        pages=_make_pages(),
    )


def _make_documents(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    base_text = words(rng, 120)
    long_text = words(rng, 30_000)
    edit_chain = [words(rng, 100)]
    for _ in range(4):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 1))
    texts = [
        *(make_toxic_words(rng, 40) for _ in range(40)),
        *(words(rng, rng.randint(5, 80)) for _ in range(80)),
        *(
            replace_random_words(rng, base_text, rng.choice([0, 1, 1, 2, 3]))
            for _ in range(40)
        ),
        *edit_chain,
        long_text,
        [*words(rng, 500), *long_text],
    ]
    texts = list(map(" ".join, texts))
    texts += [None, None, "", " \t\n", "a b", " A\vB\r\n", "a\xa0b", "Ä b", "ä b"]
    texts += [
        "it's 1½ o'clock \U0001f600\0 <|endoftext|>\n\n",
        "z" * 20_000,
        "x " * 9,
        "x " * 5,
    ]
    sources = ["hot"] * 4 + ["Zed", "ärger", "\U0001f600", "\uffee", "", None]
    rows = [
        (
            doc_id,
            text,
            rng.choice(["en", None]),
            rng.choice(sources),
            text and len(text) or None,
        )
        for doc_id, text in enumerate(texts)
    ]
    rows += [rows[50]] * 9 + [rows[-13], (60, "same id, other text", "en", "hot", 19)]
    rows += [
        (None, texts[70], "en", "hot", 0),
        (None, "no id at all", None, None, None),
    ]
    rows += [(-5, texts[71], "en", "hot", 0), (999, None, None, "only empty", None)]
    labels = [(doc_id, 1, int(doc_id < 40)) for doc_id in range(120)]
    return rows, [
        *labels,
        labels[0],
        (1, 1, 0),
        (None, 1, 1),
        (121, None, None),
        (5_000, 0, 1),
    ]


def _make_embeddings() -> list[tuple]:
    rng = np.random.default_rng(0)
    centroid = rng.normal(size=8)
    nan = float("nan")
    inf = float("inf")
    vectors = [
        *rng.normal(size=(40, 8)).tolist(),
        *(centroid + rng.normal(scale=0.12, size=(30, 8))).tolist(),
        *[centroid.tolist()] * 14,
        *(
            None,
            [],
            [0.0] * 8,
            [0.0] * 8,
            [1.0] * 7 + [None],
            [nan] * 8,
            [inf] + [1.0] * 7,
        ),
        *([1.0, 0.0, 0.0, 0.0], [49.0, 7.0, 7.0, 1.0], [1e-30, 0.0, 0.0, 0.0]),
        *([-3e5, 1.0, 0.0, 0.0], [2.0]),
    ]
    rows = [(50 * index, vector, 1) for index, vector in enumerate(vectors)]
    id_labels = [(7, 2), (8, None), (9, None), (None, 1), (-100, 1), (100, 1)]
    return [
        *rows,
        rows[4],
        *((vec_id, centroid.tolist(), label) for vec_id, label in id_labels),
    ]


def _make_pages() -> list[tuple]:
    duplicate_html = f"<nav>Home</nav><article><p>{'é' * 600}</p></article>"
    bodies = (
        [duplicate_html] * 9
        + ["s" * 999] * 2
        + ["t" * 1_000] * 2
        + [None, "", "<p>a\r\n\r\nWARC/1.0"]
    )
    bodies.append("<article>" + "<p>many more words</p>" * 20_000)
    urls = [
        *(
            "https://example.org/es/1",
            "HTTP://WWW.Example.ORG/en/12?q=/es/",
            "http://org/",
        ),
        *(
            "http://notexample.org/es/",
            "http://a.org",
            "http://a.org:80/",
            "http://a.com/fr/#/de/",
        ),
        *(
            "http://a.com/de/x",
            "http://a.com/DE/",
            "http://É.com?x://y/de/",
            "a.com/de/",
        ),
        *("https://bestcasinobonus.net/play", "https://a.com/de/\nx"),
        *("http://x.net/" + "a/" * 9_000, "://", "", None),
    ]
    rows = list(zip(range(len(urls)), urls, bodies, strict=True))
    return [
        *rows,
        rows[2],
        rows[8],
        (None, urls[0], duplicate_html),
        *[(None, None, "u" * 2_000)] * 2,
    ]
