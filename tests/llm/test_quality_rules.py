import random
import re
from collections import Counter

from crashlens.llm import quality_rules as quality
from tests.llm.rows import ODD, documents, prose

SPACE = re.compile("[ \t-\r]+")


def plain_statistics(text: str | None) -> tuple:
    text = text or ""
    words = [w for w in SPACE.split(text) if w]
    lines = [x for x in text.split("\n") if SPACE.sub("", x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)


def test_statistics_match_plain_counts(spark):
    texts = ODD + [prose(i, 200, 8) for i in range(10)] + ["a b\na b\n\n a b\n#* a b <&>", "x y z x y z x", "a a a a"]
    got = {r.doc_id: r for r in quality.judge(documents(spark, texts), []).collect()}
    for i, text in enumerate(texts):
        r, plain = got[i + 1], plain_statistics(text)
        assert tuple(r[c] for c in quality.STATISTICS) == plain
        assert r.base_failed == (plain[0] < 50 or 100 * plain[4] > 50 * plain[0]) and r.kept != r.base_failed


def test_learned_list_separates_and_reads_as_text(spark):
    rng = random.Random(1)
    texts, labels = [], []
    for i in range(400):
        low = i % 5 == 0
        words = prose(i, 60 + rng.randrange(60)).split()
        texts.append(" ".join(w + "***" if low and rng.random() < 0.6 else w for w in words))
        labels.append((i + 1, None if i % 7 == 0 else int(not low)))
    df, table = documents(spark, texts), spark.createDataFrame(labels, "doc_id long, quality int")
    rules = quality.learn_from(df, table)
    assert len(rules) == 1 and str(rules[0][0]).split(" > ")[0] in ("symbol_share", "word_length")
    kept = {r.doc_id: r.kept for r in quality.judge(df, rules).collect()}
    assert sum(kept[i + 1] == (i % 5 != 0) for i in range(400)) >= 396
    assert quality.learn_from(df, table.limit(0)) == [] == quality.learn_from(df, table.where("quality = 1"))
    assert quality.judge(df.limit(0), rules).collect() == []
