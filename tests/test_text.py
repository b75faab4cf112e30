import collections

import pyarrow.parquet as pq
import regex

from millrace.operators import sketches
from millrace.operators import text as ops
from millrace.plans import text_jobs

# Made-up lines for the test: case, apostrophes, hyphens, digits, underscores,
# accents, an empty line, Turkish dotted capital I and Greek final sigma.
LINES = [
    "Four foxes don't bark; FOUR do.",
    "'tis a well-fed cat_2, 42",
    "",
    "Été a go",
]


def _brute(lines):
    counts = collections.Counter()
    for line in lines:
        if line is None:
            continue
        for token in regex.findall(r"[\p{L}\p{N}_']+", line):
            counts[token.lower()] += 1
    return counts


def _lines(spark, rows):
    return spark.createDataFrame([(r,) for r in rows], "value string")


def test_word_count_fixture(spark):
    got = {r.word: r.n for r in ops.word_count(_lines(spark, LINES)).collect()}
    assert got == {"a": 2, "bark": 1, "cat_2": 1, "do": 1, "don't": 1, "fed": 1, "four": 2, "foxes": 1}


def test_initial_count_fixture(spark):
    got = {r.initial: r.n for r in ops.initial_count(_lines(spark, LINES)).collect()}
    assert got == {"'": 1, "4": 1, "a": 2, "b": 1, "c": 1, "d": 2, "f": 4, "g": 1, "w": 1, "é": 1}


def test_unicode_case_rules_match_python(spark):
    # Made-up words exercising full case mapping and the final-sigma rule.
    rows = ["İstanbul İİ ΟΔΟΣ ΟΔΟΣ1 ΣΑΣ ΑΣ'Σ Σ ΑΣΣ ΣΣ aΣb ΑΣ'", "ΠΑΣ_ΑΣ ǅΣ ʰΣ", None]
    got = {r.word: r.n for r in ops.all_word_counts(_lines(spark, rows)).collect()}
    assert got == dict(_brute(rows))


def test_word_count_matches_python_on_table(spark, odd_dir):
    values = pq.read_table(f"{odd_dir}/text_lines.parquet", columns=["value"]).column(0).to_pylist()
    brute = {w: n for w, n in _brute(values).items() if "a" <= w[0] <= "f"}
    got = {r.word: r.n for r in text_jobs.word_count(spark, odd_dir).collect()}
    assert got == brute


def test_tokenize_positions(spark):
    df = spark.createDataFrame([("p", 1, "Ab cd-EF"), ("p", 2, "   "), ("q", 1, "x")], "path string, line_no long, value string")
    got = sorted(tuple(r) for r in ops.tokenize(df, keep=("path", "line_no")).collect())
    assert got == [("p", 1, 1, "ab"), ("p", 1, 2, "cd"), ("p", 1, 3, "ef"), ("q", 1, 1, "x")]


def test_top_words_ranks_and_ties(spark):
    rows = ["b b a a c", "d"]
    got = [tuple(r) for r in ops.top_words(_lines(spark, rows), k=3).collect()]
    assert got == [(1, "a", 2), (2, "b", 2), (3, "c", 1)]


def test_distinct_words_approx_within_bounds(spark, sf_test):
    values = pq.read_table(f"{sf_test}/text_lines.parquet", columns=["value"]).column(0).to_pylist()
    brute = _brute(values)
    row = text_jobs.distinct_words_approx(spark, sf_test).first()
    assert row.tokens == sum(brute.values())
    assert abs(row.distinct_words - len(brute)) <= 0.05 * len(brute)


def test_frequent_words_bounds(spark, sf_test):
    values = pq.read_table(f"{sf_test}/text_lines.parquet", columns=["value"]).column(0).to_pylist()
    brute = _brute(values)
    total = sum(brute.values())
    got = {r.word: r.n for r in text_jobs.frequent_words_approx(spark, sf_test).collect()}
    for word, n in got.items():
        assert brute[word] <= n <= brute[word] + 0.001 * total
        assert brute[word] >= 0.004 * total
    for word, c in brute.items():
        if c >= 0.005 * total:
            assert word in got


def test_frequent_items_with_many_small_partitions(spark):
    # Skewed made-up items spread over many tasks, so summaries are cut and merged.
    items = ["hot"] * 3000 + ["warm"] * 700 + [f"cold{i}" for i in range(6300)]
    df = spark.createDataFrame([(x,) for x in items], "w string").repartition(16)
    got = {r.word: r.n for r in sketches.frequent_items(df, support=0.05, error=0.01).collect()}
    total = len(items)
    assert set(got) == {"hot", "warm"}
    assert 3000 <= got["hot"] <= 3000 + 0.01 * total
    assert 700 <= got["warm"] <= 700 + 0.01 * total


def test_text_plan_has_no_python(spark, sf_small):
    plan = text_jobs.word_count(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_text_report_outputs_agree(spark, tmp_path):
    src = tmp_path / "in"
    src.mkdir()
    (src / "a.txt").write_text("\n".join(LINES) + "\n", encoding="utf-8")
    (src / "b.txt").write_text("Fox fox\r\nFOUR\n", encoding="utf-8")
    rows = text_jobs.text_report(spark, str(src / "*.txt"), str(tmp_path / "w"), str(tmp_path / "i")).collect()
    words = dict(r.line.rsplit(": ", 1) for r in rows if r.output == "words")
    initials = dict(r.line.rsplit(": ", 1) for r in rows if r.output == "initials")
    assert words["fox"] == "2" and words["four"] == "3"
    for letter in "abcdef":
        total = sum(int(n) for w, n in words.items() if w[0] == letter)
        assert total == int(initials.get(letter, "0"))


def test_stream_word_count_resumes(spark, tmp_path):
    from millrace.streaming import jobs

    src = tmp_path / "src"
    src.mkdir()
    schema = "value string"
    spark.createDataFrame([("a b a",), ("c",)], schema).write.parquet(str(src / "one"))

    def stream():
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(str(src / "*"))

    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    jobs.stream_word_count(stream(), sink, ckpt)
    spark.createDataFrame([("a d",), ("zz",)], schema).write.parquet(str(src / "two"))
    jobs.stream_word_count(stream(), sink, ckpt)
    jobs.stream_word_count(stream(), sink, ckpt)
    got = {r.word: r.n for r in jobs.word_counts_from_sink(spark, sink).collect()}
    assert got == {"a": 3, "b": 1, "c": 1, "d": 1}


def test_windows_only_over_bounded_rows(spark, sf_small):
    plan = text_jobs.top_words(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Window") < plan.index("TakeOrderedAndProject")
    freq = text_jobs.frequent_words_approx(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in freq and "MapInArrow" in freq


def test_word_index_counts_files_and_lines(spark):
    import math

    from millrace.operators.text import word_index

    lines = [("p", 1, "Fox fox"), ("p", 1, "Fox fox"), ("p", 2, "owl"), ("q", 5, "OWL"), ("r", 1, "")]
    got = {(r.word, r.path): (r.n, r.first_line, round(r.weight, 9)) for r in
           word_index(spark.createDataFrame(lines, "path string, line_no long, value string")).collect()}
    assert got == {("fox", "p"): (2, 1, round(2 * math.log(3), 9)), ("owl", "p"): (1, 2, round(math.log(1.5), 9)),
                   ("owl", "q"): (1, 5, round(math.log(1.5), 9))}


def test_word_index_tokenizes_once_and_leaves_counts_in_place(spark):
    lines = [("p", 1, "Fox fox owl"), ("p", 1, "Fox fox owl"), ("p", 2, None), ("q", 5, "OWL"), ("r", 1, "")]
    frame = spark.createDataFrame(lines, "path string, line_no long, value string")

    def planned():
        index = ops.word_index(frame)
        return index._jdf.queryExecution().sparkPlan().toString(), sorted(map(tuple, index.collect()))

    plan, rows = planned()
    assert "regexp_extract_all" not in plan and "BroadcastHashJoin" in plan
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "10")  # less than any vocabulary: both sides are shuffled
    try:
        plan, merged = planned()
    finally:
        spark.conf.set(limit, before)
    assert "SortMergeJoin" in plan and merged == rows and len(rows) == 3


def test_set_phrases_equal_direct_counts(spark):
    import math
    import random
    from collections import Counter

    rng = random.Random(5)
    lines = [" ".join(rng.choice(["New York", "city", "old", "town", "a-b"]) for _ in range(rng.randrange(9))) for _ in range(80)] + [None, "", "one"]
    pairs = Counter()
    for line in lines:
        words = (line or "").lower().replace("-", " ").split()
        pairs.update(zip(words, words[1:]))
    total, want = sum(pairs.values()), []
    for (x, y), n in pairs.items():
        a, b = sum(c for p, c in pairs.items() if p[0] == x), sum(c for p, c in pairs.items() if p[1] == y)
        cells = [(n, a * b), (a - n, a * (total - b)), (b - n, (total - a) * b), (total - a - b + n, (total - a) * (total - b))]
        if n * total > a * b:
            want.append((-round(2 * sum(k * math.log(k * total / e) for k, e in cells if k), 3), x, y, n))
    got = ops.set_phrases(ops.word_pairs(spark.createDataFrame([(x,) for x in lines], "value string")), k=6).collect()
    assert [(r.rank, r.first, r.second, r.n, r.score) for r in got] == [(i + 1, x, y, n, -s) for i, (s, x, y, n) in enumerate(sorted(want)[:6])]
