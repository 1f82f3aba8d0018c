import random
import re
from collections import Counter, defaultdict

from cohortlens.llm import divergence


def plain_audit(rows, least, top):
    """The same report by one loop over every pair of sources and every term."""
    counts, held = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts[lang or "", source or ""].update(words)
        held[lang or ""].update(set(words))
    out = []
    for lang in held:
        terms = [t for t, n in held[lang].items() if n >= least]
        sources = sorted(s for l, s in counts if l == lang)

        def shares(count):
            total = sum(count[t] for t in terms) + len(terms)
            return {t: 1 + 10 ** 9 * (count[t] + 1) // total for t in terms}

        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        for a in sources:
            p = shares(counts[lang, a])
            ranked = []
            for b in sources:
                q = shares(counts[lang, b])
                if a != b:
                    ranked.append((-sum((p[t] - q[t]) ** 2 // q[t] for t in terms), b))
            out += [(lang, a, "pair", b, -v, k) for k, (v, b) in enumerate(sorted(ranked), 1)]
            used = sorted((-((p[t] - whole[t]) ** 2 // whole[t]), t.encode()) for t in terms if counts[lang, a][t] and p[t] > whole[t])
            out += [(lang, a, "term", t.decode(), -v, k) for k, (v, t) in enumerate(used[:top], 1)]
    return sorted(out)


def audited(docs, *options):
    return sorted(tuple(r) for r in divergence.audit_sources(docs, *options).select("lang", "source", "part", "item", "value", "rank").collect())


def test_matches_brute_force_on_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(divergence, "MOST_COLUMNS", 9)
    rng = random.Random(3)
    words = ["Alpha", "alpha", "É", "é", "x1y", "don't", "w" * 9000, "a_b", "中文", "ß"]
    rows = [(rng.choice(["en", "de"]), rng.choice("abc"), " ".join(rng.choices(words, range(1, 11), k=rng.randrange(30)))) for _ in range(80)]
    rows += [("en", "silent", None), ("en", None, ""), (None, "a", "rare words"), (None, "b", "42"), ("en", "a", "alpha " * 5000)]
    docs = spark.createDataFrame(rows, "lang string, source string, text string").selectExpr("*", "1 AS term", "2 AS n", "3 AS docs")
    assert audited(docs, 3, 4) == plain_audit(rows, 3, 4)
    assert audited(docs.limit(0)) == []


def test_joint_prices_stay_exact_beyond_64_bits():
    levels = divergence.np.array([[3, 0], [0, 3]] * 3000)
    totals = [4, 4]  # shares of all and of a quarter
    p, q = 1 + 10 ** 9, 1 + 10 ** 9 // 4
    assert divergence.joint_prices(levels, totals)[0, 1] == 3000 * ((p - q) ** 2 // q + (p - q) ** 2 // p)
