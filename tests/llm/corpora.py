"""Small synthetic corpora for the tests."""

import random
import re
from collections import Counter

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """rank variant digest document size copies kept counts failed_rules salt precedence length node row first
    n_words _first _slice _salt""".split()

_FUNCTION_WORDS = "the of and to in is that it".split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def id_order(doc_id):
    """Return a sort key that orders ids ascending, with nulls last."""
    return (doc_id is None, doc_id or 0)


def generate_text(rng, n_words, vocabulary=5000):
    def generate_word():
        return (
            rng.choice(_FUNCTION_WORDS)
            if rng.random() < 0.25
            else f"{rng.choice('wWé')}{rng.randrange(vocabulary)}"
        )

    return "".join(
        generate_word() + rng.choice("       \n") for _ in range(n_words)
    ).strip()


def edited(rng, text, n_edits):
    words = split_words(text)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_corpus():
    """Build `(doc_id, text, source)` rows that cover edge cases.

    Includes exact and near duplicates, shared passages, nulls, duplicate rows and a long document.
    """
    rng = random.Random(7)
    texts = [
        generate_text(rng, rng.choice([1, 3, 4, 12, 49, 50, 51, 90, 300]))
        for _ in range(60)
    ]
    passage = generate_text(rng, 70)
    original = generate_text(rng, 200)
    texts += [
        f"{generate_text(rng, rng.randrange(40))} {passage} {generate_text(rng, rng.randrange(40))}"
        for _ in range(25)
    ]
    texts += [edited(rng, original, n_edits) for n_edits in (0, 1, 2, 3, 5, 8, 13, 40)]
    texts += [
        original.upper(),
        original.replace(" ", " \t "),
        *[texts[5]] * 30,
        *rng.sample(texts, 10),
    ]
    texts += [
        None,
        None,
        "",
        "",
        " \n\t",
        "a" * 300,
        "a" * 51,
        "ab " * 120,
        "ab " * 60,
        "\0" * 70,
        "\0" * 52,
    ]
    texts += [
        "Zwölf  Boxkämpfer\xa0 \u2003 世界 🙂 \r\n\x0b it's <|endoftext|>  <|endoftext|> ΟΔΟΣ e\u0301 \u0301"
    ]
    texts += [f"{generate_text(rng, 15_000)} {original} {generate_text(rng, 15_000)}"]
    ids = rng.sample(range(-20, 400), len(texts))
    sources = [rng.choice(["web"] * 6 + ["Books", "été", "tiny", None]) for _ in texts]
    rows = list(zip(ids, texts, sources))
    rows += [rows[7], rows[7], rows[70], (ids[70], generate_text(rng, 80), "web")]
    rows += [(2**40, original, "rare"), (500, None, "blank")]
    return rows + [
        (None, passage, None),
        (None, generate_text(rng, 60), "web"),
        (None, None, None),
    ]


def frame(spark, rows, num_partitions=4):
    """Create a documents DataFrame from `(doc_id, text)` or `(doc_id, text, source)` rows."""
    data = [
        (doc_id, text, None, next(iter(source), None), len(text or "") or None)
        for doc_id, text, *source in rows
    ]
    return spark.createDataFrame(data, SCHEMA).coalesce(num_partitions)


def collect_row_counts(df, *columns):
    """Collect the given columns (all by default) as a multiset of row tuples."""
    return Counter(map(tuple, df.select(*(columns or df.columns)).collect()))
