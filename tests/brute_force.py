"""Brute-force Python statements of the feed and text jobs, for testing.

Plain dictionaries and loops over all rows, written from the job
definitions, independent of the Spark code.
"""

from __future__ import annotations

import collections
import datetime as dt
import itertools
import json
import math

import pyarrow.parquet as pq
import regex

TOKEN = regex.compile(r"https?://[^ \t\n\x0b\f\r]+|[\p{L}\p{N}]+|#")
UTC = dt.timezone.utc
SEOUL = dt.timedelta(hours=9)


def load(base, name):
    return pq.read_table(f"{base}/{name}.parquet").to_pylist()


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("repeated key")
    return dict(pairs)


def _refuse_constant(_):
    raise ValueError("not JSON")


def parse(payload):
    if payload is None:
        return None
    try:
        value = json.loads(payload, object_pairs_hook=_no_duplicates, parse_constant=_refuse_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def reason(obj):
    if obj is None:
        return "bad_json"
    if obj.get("text") is None:
        return "no_text"
    if not isinstance(obj["text"], str):
        return "text_not_string"
    if obj.get("lang") is None:
        return "no_lang"
    if not isinstance(obj["lang"], str):
        return "lang_not_string"
    if obj["lang"] != "en":
        return "not_english"
    return None


def naive(ts):
    return ts.astimezone(UTC).replace(tzinfo=None) if ts.tzinfo else ts


def window(ts, seconds):
    epoch = int((naive(ts) - dt.datetime(1970, 1, 1)).total_seconds() // seconds * seconds)
    return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=epoch)


class Feed:
    def __init__(self, base):
        self.messages = {}
        for row in load(base, "posts"):
            self.messages.setdefault(row["message_id"], row)
        self.lexicon = {r["word"]: (r["tag"], r["score"]) for r in load(base, "lexicon")}
        self.objects = {m: parse(r["payload"]) for m, r in self.messages.items()}
        self.reasons = {m: reason(o) for m, o in self.objects.items()}
        self.english = {m: self.objects[m]["text"].lower() for m, r in self.reasons.items() if r is None}

    def tag(self, token):
        if token in self.lexicon:
            return self.lexicon[token][0]
        return "ADJ" if regex.search("(ble|ful|ous|ive)$", token) else "NOUN"

    def tokens(self, mid):
        return [(i, t, self.tag(t), self.lexicon.get(t, (None, None))[1])
                for i, t in enumerate(TOKEN.findall(self.english[mid]))]

    def time(self, mid):
        return naive(self.messages[mid]["publish_time"])

    def polarity(self, mid):
        scores = [s for _, _, _, s in self.tokens(mid) if s is not None]
        return (sum(scores) / len(scores) if scores else 0.0), len(scores)

    def terms(self, mid):
        for i, t, g, _ in self.tokens(mid):
            if g == "NOUN" and not (t == "#" or t.startswith("http")):
                yield "noun", t
            elif g == "ADJ":
                yield "adj", t

    def hashtags(self, mid):
        tags = (self.objects[mid].get("entities") or {}).get("hashtags")
        if not isinstance(tags, list):
            return []
        return [h["text"] for h in tags if isinstance(h, dict) and isinstance(h.get("text"), str)]


def english_post_texts(f):
    return [(m, f.time(m), t) for m, t in f.english.items()]


def post_rejects(f):
    return [(m, f.time(m), r, f.messages[m]["payload"]) for m, r in f.reasons.items() if r is not None]


def reject_counts_per_window(f):
    c = collections.Counter((window(f.time(m), 60), r or "accepted") for m, r in f.reasons.items())
    return [(w, r, n) for (w, r), n in c.items()]


def language_mix_per_window(f):
    def lang(m):
        o = f.objects[m]
        if o is None:
            return "<invalid>"
        return o["lang"] if isinstance(o.get("lang"), str) else "<none>"
    c = collections.Counter((window(f.time(m), 60), lang(m)) for m in f.messages)
    return [(w, l, n) for (w, l), n in c.items()]


def payload_shape_counts(f):
    def shape(o):
        if o is None:
            return "<invalid>"
        return ",".join(sorted(o)) if o else "{}"
    c = collections.Counter((window(f.time(m), 3600), shape(o)) for m, o in f.objects.items())
    return [(w, s, n) for (w, s), n in c.items()]


def hashtag_counts(f):
    occ, msgs = collections.Counter(), collections.Counter()
    for m, o in f.objects.items():
        if o is None or not isinstance(o.get("text"), str):
            continue
        tags = [t.lower() for t in f.hashtags(m)]
        w = window(f.time(m), 3600)
        for t in tags:
            occ[(w, t)] += 1
        for t in set(tags):
            msgs[(w, t)] += 1
    return [(w, t, n, msgs[(w, t)]) for (w, t), n in occ.items()]


def tag_tokens(f):
    return [(m, i, t, g, s) for m in f.english for i, t, g, s in f.tokens(m)]


def analyze_text(f):
    out = []
    for m in f.english:
        toks = f.tokens(m)
        out.append((m, [t for _, t, g, _ in toks if g == "NOUN"], [t for _, t, g, _ in toks if g == "ADJ"],
                    f.polarity(m)[0]))
    return out


def sentiment_polarity(f):
    return [(m, *f.polarity(m)) for m in f.english]


def noun_occurrences(f):
    return [(m, f.time(m), i, t) for m in f.english for i, t, g, _ in f.tokens(m)
            if g == "NOUN" and not (t == "#" or t.startswith("http"))]


def unknown_word_counts(f):
    occ, posts = collections.Counter(), collections.Counter()
    for m in f.english:
        words = [t for _, t, _, _ in f.tokens(m)
                 if t != "#" and not regex.match(r"https?://", t) and t not in f.lexicon]
        occ.update(words)
        posts.update(set(words))
    return [(t, n, posts[t]) for t, n in occ.items()]


def term_counts(f, seconds):
    c = collections.Counter()
    for m in f.english:
        w = window(f.time(m), seconds)
        for kind, t in f.terms(m):
            c[(kind, w, t)] += 1
    return c


def trending_terms(f):
    return [(k, w + SEOUL, t, n) for (k, w, t), n in term_counts(f, 30).items()]


def top_terms_per_window(f, k=10):
    groups = collections.defaultdict(list)
    for (kind, w, t), n in term_counts(f, 30).items():
        groups[(kind, w)].append((-n, t))
    out = []
    for (kind, w), items in groups.items():
        for rank, (neg, t) in enumerate(sorted(items)[:k], start=1):
            out.append((kind, w, rank, t, -neg))
    return out


def hourly_term_counts(f):
    count, posts = collections.Counter(), collections.Counter()
    for m in f.english:
        w = window(f.time(m), 3600)
        terms = list(f.terms(m))
        for kind, t in terms:
            count[(kind, w, t)] += 1
        for kind, t in set(terms):
            posts[(kind, w, t)] += 1
    return [(k, w, t, n, posts[(k, w, t)]) for (k, w, t), n in count.items()]


def noun_window_counts(f, seconds):
    return {(w, t): n for (k, w, t), n in term_counts(f, seconds).items() if k == "noun"}


def sliding_term_counts(f):
    c = collections.Counter()
    for m in f.english:
        last = window(f.time(m), 30)
        for back in range(10):
            start = last - dt.timedelta(seconds=30 * back)
            for kind, t in f.terms(m):
                if kind == "noun":
                    c[(start, t)] += 1
    return [(s, s + dt.timedelta(minutes=5), t, n) for (s, t), n in c.items()]


def window_sentiment(f):
    groups = collections.defaultdict(list)
    for m in f.english:
        groups[window(f.time(m), 30)].append(f.polarity(m))
    return [(w, w + SEOUL, len(v), sum(1 for _, s in v if s), sum(p for p, _ in v) / len(v))
            for w, v in groups.items()]


def author_sentiment(f):
    groups = collections.defaultdict(list)
    for m in f.english:
        a = f.messages[m]["author_id"]
        if a is not None:
            groups[(a, f.time(m).date())].append(f.polarity(m)[0])
    return [(a, d, len(v), sum(v) / len(v)) for (a, d), v in groups.items()]


def sentiment_by_hashtag(f):
    groups = collections.defaultdict(list)
    for m in f.english:
        for t in {h.lower() for h in f.hashtags(m)}:
            groups[t].append(f.polarity(m)[0])
    return [(t, len(v), sum(v) / len(v)) for t, v in groups.items()]


def term_bursts(f, min_count=5, factor=3.0, history=10):
    counts = noun_window_counts(f, 30)
    out = []
    for (w, t), n in counts.items():
        base = sum(counts.get((w - dt.timedelta(seconds=30 * k), t), 0) for k in range(1, history + 1)) / history
        if n >= min_count and n >= factor * base:
            out.append((w, t, n, base))
    return out


def new_terms(f):
    first = {}
    for (w, t), n in noun_window_counts(f, 30).items():
        if t not in first or w < first[t][0]:
            first[t] = (w, n)
    return [(t, w, n) for t, (w, n) in first.items()]


def approx_term_counts(f, share=0.01):
    counts = noun_window_counts(f, 3600)
    totals = collections.Counter()
    for (w, t), n in counts.items():
        totals[w] += n
    return [(w, t, float(n)) for (w, t), n in counts.items() if n >= share * totals[w]]


def payload_counts(base):
    seen = {}
    for r in load(base, "bus_messages"):
        seen.setdefault(r["message_id"], r["payload"].upper())
    return list(collections.Counter(seen.values()).items())


def word_count(base):
    c = collections.Counter(r["value"].upper() for r in load(base, "word_values") if r["value"] is not None)
    return list(c.items())


sliding_term_counts_batch = sliding_term_counts


def daily_trend_report(f, k=20):
    days = collections.defaultdict(lambda: collections.defaultdict(collections.Counter))
    for m in f.english:
        for kind, t in f.terms(m):
            if kind == "noun":
                days[(f.time(m) + SEOUL).date()][t][f.messages[m]["author_id"]] += 1
    ranks = {d: {t: i + 1 for i, t in enumerate(sorted(nouns, key=lambda t: (-sum(nouns[t].values()), t)))}
             for d, nouns in days.items()}
    out = []
    for d, nouns in days.items():
        for t, rank in ranks[d].items():
            if rank <= k:
                total, known = sum(nouns[t].values()), [n for a, n in nouns[t].items() if a is not None]
                out.append((d, rank, t, total, len(known), max(known, default=0) / total,
                            ranks.get(d - dt.timedelta(days=1), {}).get(t)))
    return out


def _int64(value):
    return value if type(value) is int and -2**63 <= value < 2**63 else None


def apply_deletions(f):
    gone, out = set(), []
    for o in f.objects.values():
        status = (o or {}).get("delete")
        status = status.get("status") if isinstance(status, dict) else None
        gone.add(_int64(status.get("id")) if isinstance(status, dict) else None)
    for m, o in f.objects.items():
        if o is not None and isinstance(o.get("text"), str):
            post = _int64(o.get("id"))
            if post is None or post not in gone:
                out.append((m, f.time(m), f.messages[m]["author_id"], post, o["text"],
                            o["lang"] if isinstance(o.get("lang"), str) else None))
    return out


def _nouns_of_posts(feed):
    return {mid: sorted({term for kind, term in feed.terms(mid) if kind == "noun"}) for mid in feed.english}


def hourly_top_noun_pairs(feed, k=20):
    counts = collections.defaultdict(collections.Counter)
    for mid, nouns in _nouns_of_posts(feed).items():
        counts[window(feed.time(mid), 3600)].update(itertools.combinations(nouns, 2))
    for start, pairs in counts.items():
        best = sorted(pairs.items(), key=lambda pair: (-pair[1], pair[0]))[:k]
        yield from ((start, rank, a, b, n) for rank, ((a, b), n) in enumerate(best, 1))


def noun_cooccurrence_components(feed, min_posts=20):
    pairs = collections.Counter(pair for nouns in _nouns_of_posts(feed).values() for pair in itertools.combinations(nouns, 2))
    group = {}
    for (a, b), n in pairs.items():
        if n >= min_posts:
            joined = group.get(a, {a}) | group.get(b, {b})
            group.update(dict.fromkeys(joined, joined))
    return [(noun, min(members), len(members)) for noun, members in group.items()]


def trending_phrases(base):
    rows = [(naive(r["publish_time"]), regex.findall(r"[\p{L}\p{N}]+", r["text"].lower())) for r in load(base, "headlines") if r["text"] is not None]
    for _ in range(2):
        single = collections.Counter(unit for _, units in rows for unit in units)
        both = collections.Counter(pair for _, units in rows for pair in zip(units, units[1:]))
        total, after = sum(single.values()), []
        for time, units in rows:
            read = []
            while units:
                joins = len(units) > 1 and (n := both[units[0], units[1]]) >= 10 and n * total >= 20 * single[units[0]] * single[units[1]]
                read.append(" ".join(units[: 1 + joins]))
                units = units[1 + joins:]
            after.append((time, read))
        rows = after
    found = collections.Counter((window(time, 3600), unit) for time, units in rows for unit in units if " " in unit)
    return [(*key, n) for key, n in found.items()]


def trend_starters(feed):
    counts, early, nouns = noun_window_counts(feed, 3600), collections.defaultdict(set), collections.defaultdict(set)
    for mid in feed.english:
        author, start = feed.messages[mid]["author_id"], window(feed.time(mid), 3600)
        for kind, term in feed.terms(mid):
            if kind == "noun" and author is not None:
                early[start, term].add(author)
                nouns[author].add(term)
    started = collections.Counter()
    for (start, noun), n in counts.items():
        before = [(start - dt.timedelta(hours=h), noun) for h in range(1, 7)]
        if n >= 20 and n >= 3 * sum(counts.get(w, 0) for w in before) / 6:
            started.update(set().union(*(early.get(w, ()) for w in before)))
    return [(author, n, len(nouns[author])) for author, n in started.items()]


def trend_digest(feed, k=20):
    """(day, noun) -> number of vectors, and every post's mean product with all of them."""
    days, found = collections.defaultdict(dict), {}
    for mid in feed.english:
        days[(feed.time(mid) + SEOUL).date()][mid] = collections.Counter(t for kind, t in feed.terms(mid) if kind == "noun")
    for day, posts in days.items():
        holding = collections.Counter(noun for nouns in posts.values() for noun in nouns)
        mentions = sum(posts.values(), collections.Counter())
        for trend, _ in sorted(mentions.items(), key=lambda item: (-item[1], item[0]))[:k]:
            vectors = {}
            for mid, nouns in posts.items():
                vector = {n: w for n in nouns if n != trend and (w := math.log(len(posts) / holding[n]))} if trend in nouns else {}
                length = math.sqrt(sum(w * w for w in vector.values()))
                if length:
                    vectors[mid] = {n: w / length for n, w in vector.items()}
            total = collections.Counter()
            for vector in vectors.values():
                total.update(vector)
            if vectors:
                found[day, trend] = len(vectors), {m: sum(w * total[n] for n, w in v.items()) / len(vectors) for m, v in vectors.items()}
    return found
