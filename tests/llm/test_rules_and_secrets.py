"""The rule ledger and the secret scan against brute-force versions."""

import re
from collections import Counter

from pyspark.sql import functions as F

from procurelens.llm import quality_rules, secrets

WORD = re.compile(r"[^ \x09-\x0D]+")


def measured(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_ledger_matches_a_brute_force_version(docs, odd_texts):
    lines = "one two\none two\n\n \nthree # $ one two three four five one two three four five"
    pairs = [*odd_texts, (20, lines), (21, "x y " * 40), (22, "ONE TWO THREE FOUR FIVE SIX SEVEN EIGHT NINE TEN")]
    rows = quality_rules.apply_policy(quality_rules.ledger(docs(pairs))).collect()
    got = Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows)
    assert got == Counter((key, *measured(text)) for key, text in pairs)
    for r in rows:
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
    kept = {r.doc_id for r in rows if r.kept}
    assert {4, 5, 6} <= kept and not {1, 2, 3, 7, 20, 21, 22} & kept


def test_policies_keep_columns_and_ablation_counts_rules(docs, odd_texts):
    table = docs(odd_texts)
    kept = quality_rules.passing(table)
    assert kept.columns == table.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter({4: 1, 5: 1, 6: 2, None: 1})
    effect = {r.rule: (r.failing, r.only_this) for r in quality_rules.ablation(quality_rules.ledger(table)).collect()}
    assert effect["few_words"] == (4, 4)
    assert effect["repeated_passages"] == (1, 0) and effect["word_length"] == (1, 0)
    assert quality_rules.passing(docs([(1, "a")]).limit(0)).count() == 0


ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
# Made-up credentials.
KEY, HEX = "AKIA" + "Q7" * 9, "0123456789abcdef" * 2
SECRETS = [
    f'é password = "hunter2x" and token: ab and {KEY} end',
    f"api_key={HEX}; secret=token: abcdefgh",
    "Token 'x' Secret : 'zzzzzz'passwd=........",
    f"{HEX}{HEX} AKIASHORT",
]


def spans(text):
    text = text or ""
    found = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


def test_secret_spans_match_the_patterns(spark, docs, odd_texts):
    pairs = [*odd_texts, *enumerate(SECRETS, 100)]
    rows = secrets.scan(spark, docs(pairs)).collect()
    got = Counter((r.doc_id, tuple((s.start, s.rank, s.kind, s.end) for s in r.spans)) for r in rows)
    assert got == Counter((key, tuple(spans(text))) for key, text in pairs)
    assert secrets.scan(spark, docs([(1, "a")]).limit(0)).count() == 0


def test_spans_of_a_text_with_very_many_secrets(spark, docs):
    text = " é ".join(f"{n:032x} token={n:08}" for n in range(8000))
    [row] = secrets.scan(spark, docs([(1, text)])).collect()
    assert [(s.start, s.rank, s.kind, s.end) for s in row.spans] == spans(text)


def test_copied_examples_stay_and_own_credentials_are_masked(spark, docs):
    own = [(1, f"start password={HEX[:20]} end {HEX}"), (2, None), (3, "nothing here")]
    copied = [(10 + n, f"manual says {KEY} number {n}") for n in range(7)]
    masked = secrets.redacted(spark, docs(own + copied))
    text = {r.doc_id: r.text for r in masked.collect()}
    assert text[1] == "start password=[SECRET] end [SECRET]" and text[2] is None and text[3] == "nothing here"
    assert all(text[key] == body for key, body in copied)
    assert masked.columns == docs(own).columns
    found = {r.doc_id: (r.n_live, r.n_example) for r in secrets.scan(spark, docs(own + copied)).collect()}
    assert found[1] == (2, 0) and found[10] == (0, 1)


def test_a_text_with_very_many_credentials_is_masked_throughout(spark, docs):
    text = "".join(f"é{n} {n:032x} " for n in range(20_000))
    masked = secrets.redacted(spark, docs([(1, text + "end")])).first().text
    assert masked == "".join(f"é{n} [SECRET] " for n in range(20_000)) + "end"


def test_overlapping_stretches_get_one_mark(spark):
    rows = spark.createDataFrame(
        [("abcdefghij", [(1, 3), (2, 5), (7, 8)]), ("abc", []), ("abc", [(0, 3)])],
        "body string, cuts array<struct<start:int,end:int>>",
    )
    got = [r[0] for r in rows.select(secrets.masked(F.col("body"), F.col("cuts"))).collect()]
    assert got == ["a[SECRET]fg[SECRET]ij", "abc", "[SECRET]"]
