"""Report jobs agree with plain-Python models on the small and the odd tables."""

import math
import os
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tests import brute

from crowdscore import jobs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def _naive(ts):
    return ts.replace(tzinfo=None) if ts is not None else None


def _s(x):
    return x if isinstance(x, str) else None


@pytest.fixture(scope="module")
def world(spark, folder):
    lines = jobs.table(spark, folder, "tweet_lines").collect()
    recs = {}
    notices = set()
    for r in lines:
        shape, obj = brute.decode(r.value)
        if shape != "object":
            continue
        d = obj.get("delete")
        if isinstance(d, dict) and isinstance(d.get("status"), dict) and isinstance(d["status"].get("id_str"), str):
            notices.add(d["status"]["id_str"])
        if not isinstance(obj.get("text"), str):
            continue
        user = obj.get("user") if isinstance(obj.get("user"), dict) else {}
        ent = obj.get("entities") if isinstance(obj.get("entities"), dict) else {}
        tags = ent.get("hashtags")
        tags = [h["text"] for h in tags if isinstance(h, dict) and isinstance(h.get("text"), str)] if isinstance(tags, list) else None
        rt = obj.get("retweeted_status") if isinstance(obj.get("retweeted_status"), dict) else {}
        recs[r.line_id] = {
            "received": r.received_at, "text": obj["text"], "created": _naive(brute.parse_date(obj.get("created_at"))),
            "id_str": _s(obj.get("id_str")), "user_id": _s(user.get("id_str")), "tags": tags, "retweet_of": _s(rt.get("id_str")),
        }
    goal = {k: (b, _naive(s), t) for k, (b, s, t) in brute.detect((r.line_id, r.value) for r in lines).items()}
    return {"lines": lines, "recs": recs, "notices": notices, "goal": goal}


def _dedupe(world):
    best = {}
    copies = Counter()
    for lid, r in world["recs"].items():
        if r["id_str"] is None:
            continue
        copies[r["id_str"]] += 1
        k = (r["received"], lid)
        if r["id_str"] not in best or k < best[r["id_str"]][0]:
            best[r["id_str"]] = (k, lid)
    return {i: (v[1], copies[i]) for i, v in best.items()}


def test_dedupe_and_delete_notices(spark, folder, world):
    want = _dedupe(world)
    got = {r.id_str: (r.line_id, r.copies) for r in jobs.dedupe_tweets_by_id(spark, folder).collect()}
    assert got == want
    kept = {r.id_str for r in jobs.apply_delete_notices(spark, folder).collect()}
    assert kept == {i for i in want if i not in world["notices"]}


def test_late_tweet_report(spark, folder, world):
    per = defaultdict(list)
    for r in world["recs"].values():
        if r["created"] is not None:
            per[r["created"].date()].append((r["received"] - r["created"]).total_seconds())
    want = {d: (len(v), sum(x > 600 for x in v), sum(x > 86400 for x in v), sum(x < 0 for x in v), math.floor(max(v))) for d, v in per.items()}
    got = {r.day: (r.tweets, r.late_10m, r.late_1d, r.early, r.max_delay_seconds) for r in jobs.late_tweet_report(spark, folder).collect()}
    assert got == want


def test_keyword_hits(spark, folder, world):
    import regex
    want = Counter()
    for r in world["recs"].values():
        flat = r["text"].replace("\n", " ")
        low = flat.lower()
        for w in brute.GOALS:
            pat = regex.compile(r"\A(?:[^" + brute.N + r"]*[^" + brute.W + brute.N + r"])?\p{Mn}*" + w + r"(?:[^" + brute.W + r"$][^$]*)?\Z", regex.DOTALL)
            want[w] += bool(pat.search(low))
        want["scoreline"] += bool(brute.SCORE.search(flat))
        want["any"] += brute.is_goal(flat)
    got = {r.keyword: r.tweets for r in jobs.keyword_hits_per_keyword(spark, folder).collect()}
    assert got == {k: want.get(k, 0) for k in brute.GOALS + ["scoreline", "any"]}


def _usable(spark, folder):
    rows = [r for r in jobs.table(spark, folder, "tweet_labels").collect() if r.is_goal is not None]
    by = defaultdict(list)
    for r in rows:
        by[(r.line_id, r.annotator)].append(r)
    out = {}
    for k, rs in by.items():
        last = max(r.labeled_at for r in rs)
        vals = {r.is_goal for r in rs if r.labeled_at == last}
        if len(vals) == 1:
            out[k] = vals.pop()
    return out


def test_labels(spark, folder, world):
    usable = _usable(spark, folder)
    per = defaultdict(list)
    for (lid, _), v in usable.items():
        per[lid].append(v)
    conflicts = {lid: (len(v), sum(v), len(v) - sum(v)) for lid, v in per.items() if 0 < sum(v) < len(v)}
    got = {r.line_id: (r.annotators, r.yes, r.no) for r in jobs.label_conflicts(spark, folder).collect()}
    assert got == conflicts
    predicted = {lid for lid, r in world["recs"].items() if brute.is_goal(r["text"].replace("\n", " "))}
    c = Counter()
    for lid, v in per.items():
        yes, no = sum(v), len(v) - sum(v)
        if yes == no:
            continue
        verdict, pred = yes > no, lid in predicted
        c[("t" if verdict == pred else "f") + ("p" if pred else "n")] += 1
    row = jobs.detector_label_agreement(spark, folder).collect()[0]
    assert (row.tp, row.fp, row.fn, row.tn) == (c["tp"], c["fp"], c["fn"], c["tn"])
    assert row.lines == sum(c.values())


def _valid_scorer_lines(spark, folder):
    out = []
    for r in jobs.table(spark, folder, "scorer_lines").collect():
        if "\t" not in r.value:
            continue
        key, rest = r.value.split("\t", 1)
        val = rest.split("\t", 1)[0]
        if val:
            out.append((key, val, r))
    return out


def test_saved_runs(spark, folder):
    valid = _valid_scorer_lines(spark, folder)
    newest = {}
    for key, val, r in valid:
        k = (r.modified_at, r.line_id)
        if key not in newest or k > newest[key][0]:
            newest[key] = (k, val)
    got = {r.bucket_key: (r.scorer, r.line_id) for r in jobs.merge_scorer_runs(spark, folder).collect()}
    assert got == {k: (v[1], v[0][1]) for k, v in newest.items()}
    per = defaultdict(lambda: (set(), set()))
    for key, val, r in valid:
        per[key][0].add(r.source_file.split("/goal_scorer_definer_output")[0])
        per[key][1].add(val)
    want = {k: (len(runs), sorted(names)) for k, (runs, names) in per.items() if len(names) >= 2}
    got = {r.bucket_key: (r.runs, list(r.names)) for r in jobs.scorer_run_disagreement(spark, folder).collect()}
    assert got == want
    tally = Counter(val for _, val, _ in valid)
    assert {r.scorer: r.goals for r in jobs.tally_scorer_files(spark, folder).collect()} == dict(tally)


def test_top_hashtags_and_posters(spark, folder, world):
    deduped = _dedupe(world)
    per = Counter()
    for _, (lid, _) in deduped.items():
        r = world["recs"][lid]
        if r["created"] is None or not r["tags"]:
            continue
        for t in {t.lower() for t in r["tags"]}:
            per[(r["created"].date(), t)] += 1
    days = defaultdict(list)
    for (d, t), n in per.items():
        days[d].append((-n, t.encode("utf-8"), t, n))
    want = {(d, i + 1): (t, n) for d, v in days.items() for i, (_, _, t, n) in enumerate(sorted(v)[:10])}
    got = {(r.day, r.rank): (r.hashtag, r.tweets) for r in jobs.top_hashtags_per_day(spark, folder).collect()}
    assert got == want
    users = Counter()
    goals = Counter()
    for _, (lid, _) in deduped.items():
        u = world["recs"][lid]["user_id"]
        if u is not None:
            users[u] += 1
            goals[u] += lid in world["goal"]
    order = sorted(users, key=lambda u: (-users[u], u))[:20]
    got = [(r.rank, r.user_id, r.tweets, r.goal_tweets) for r in jobs.top_posters(spark, folder).orderBy("rank").collect()]
    assert got == [(i + 1, u, users[u], goals[u]) for i, u in enumerate(order)]


def _scorers(spark, folder, world):
    recs = brute.roster_records([r.content for r in jobs.table(spark, folder, "roster_files").where("roster_id = 1").collect()][0])
    votes = brute.votes(world["goal"], brute.aliases(recs))
    starts = {v[0]: world["goal"][lid][1] for lid, v in votes.items()}
    return brute.elect((v[0], v[2]) for v in votes.values()), starts, votes, recs


def test_goal_events_and_sliding_windows(spark, folder, world):
    scorers, starts, votes, _ = _scorers(spark, folder, world)
    rows = sorted((s, starts[b], n) for b, (s, n) in scorers.items() if s != brute.SENTINEL)
    events = []
    for s, t, n in rows:
        if events and events[-1][0] == s and t - events[-1][2] == timedelta(minutes=5):
            e = events[-1]
            events[-1] = (s, e[1], t, e[3] + 1, e[4] + n)
        else:
            events.append((s, t, t, 1, n))
    got = sorted((r.scorer, r.first_start, r.last_start, r.buckets, r.votes) for r in jobs.goal_events_merged(spark, folder).collect())
    assert [(a, b.replace(tzinfo=None), c.replace(tzinfo=None), d, e) for a, b, c, d, e in got] == \
        [(a, b.replace(tzinfo=None), c.replace(tzinfo=None), d, e) for a, b, c, d, e in sorted(events)]
    per = []
    for lid, v in votes.items():
        ts = world["goal"][lid][1]
        for w in (ts, ts - timedelta(minutes=5)):
            per.append((w.replace(tzinfo=None).isoformat(), v[2]))
    want = {k: v for k, v in brute.elect(per).items()}
    got = {r.window_start.replace(tzinfo=None).isoformat(): (r.scorer, r.votes) for r in jobs.sliding_window_votes(spark, folder).collect()}
    assert got == want


def test_official_comparisons(spark, folder, world):
    scorers, starts, _, recs = _scorers(spark, folder, world)
    sched = {r.match_id: r for r in jobs.table(spark, folder, "match_schedule").collect()}
    goals = jobs.table(spark, folder, "official_goals").collect()
    countries = defaultdict(set)
    for _, name, country in recs:
        if country is not None:
            countries[name].add(country)

    def wall(g):
        m = g.minute
        add = m + (g.stoppage or 0) + (15 if m > 45 else 0) + (5 if m > 90 else 0)
        return sched[g.match_id].kickoff + timedelta(minutes=add)

    recall = {}
    for g in goals:
        t = wall(g)
        c = sorted((starts[b], b) for b, (s, _) in scorers.items() if s == g.player and t - timedelta(minutes=5) <= starts[b] < t + timedelta(minutes=15))
        recall[g.goal_id] = (bool(c), c[0][1] if c else None, int((c[0][0] - t).total_seconds()) if c else None)
    got = {r.goal_id: (r.detected, r.first_bucket_key, r.latency_seconds) for r in jobs.official_goal_recall(spark, folder).collect()}
    assert got == recall
    confirm = {}
    for b, (s, _) in scorers.items():
        if s == brute.SENTINEL:
            continue
        c = sorted((wall(g), g.goal_id) for g in goals if g.player == s and starts[b] - timedelta(minutes=15) < wall(g) <= starts[b] + timedelta(minutes=5))
        confirm[b] = c[0][1] if c else None
    got = {r.bucket_key: r.goal_id for r in jobs.bucket_confirmation(spark, folder).collect()}
    assert got == confirm
    per_match = {}
    for mid, m in sched.items():
        lo, hi = m.kickoff - timedelta(minutes=15), m.kickoff + timedelta(minutes=150)
        det = sum(1 for b, (s, _) in scorers.items() if s != brute.SENTINEL and lo <= starts[b] < hi and countries[s] & {m.home, m.away})
        per_match[mid] = (sum(1 for g in goals if g.match_id == mid), det)
    got = {r.match_id: (r.official, r.detected) for r in jobs.goals_per_match(spark, folder).collect()}
    assert got == per_match


def test_nested_extraction(spark, folder, world):
    want = {}
    for r in world["lines"]:
        shape, obj = brute.decode(r.value)
        if shape != "object":
            continue
        user = obj.get("user") if isinstance(obj.get("user"), dict) else {}
        fc = user.get("followers_count")
        fc = fc if isinstance(fc, int) and not isinstance(fc, bool) and -2**63 <= fc < 2**63 else None
        want[r.line_id] = (_s(obj.get("id_str")), _s(user.get("id_str")), _s(user.get("screen_name")), fc, _s(obj.get("lang")))
    got = {r.line_id: (r.id_str, r.user_id, r.screen_name, r.followers, r.lang) for r in jobs.json_extract_nested(spark, folder).collect()}
    assert got == want


def test_hourly_volume_and_spikes(spark, folder, world):
    _, _, votes, _ = _scorers(spark, folder, world)

    def hour(ts):
        return ts.replace(minute=0, second=0, microsecond=0)

    tweets = Counter(hour(r["created"]) for r in world["recs"].values() if r["created"] is not None)
    goals = Counter(hour(world["recs"][lid]["created"]) for lid in world["goal"])
    vts = Counter(hour(world["recs"][lid]["created"]) for lid in votes)
    lo, hi = min(tweets), max(tweets)
    want = {}
    h = lo
    while h <= hi:
        want[h] = (tweets[h], goals[h], vts[h])
        h += timedelta(hours=1)
    got = {r.hour: (r.tweets, r.goal_tweets, r.votes) for r in jobs.hourly_tweet_volume(spark, folder).collect()}
    assert got == want
    per = Counter(v[1] for v in world["goal"].values())
    spikes = {}
    for start, n in per.items():
        base = sum(per[start - timedelta(minutes=5 * i)] for i in range(1, 13)) / 12
        if n >= 20 and n >= 3 * base:
            spikes[start] = (n, base)
    got = {r.bucket_start: (r.goal_tweets, r.baseline) for r in jobs.goal_spike_buckets(spark, folder).collect()}
    assert got.keys() == spikes.keys()
    for k in got:
        assert got[k][0] == spikes[k][0] and abs(got[k][1] - spikes[k][1]) < 1e-9


def test_retweet_share(spark, folder, world):
    per = defaultdict(lambda: [0, 0])
    for lid, (key, _, text) in world["goal"].items():
        per[key][0] += 1
        per[key][1] += text.startswith("RT @") or world["recs"][lid]["retweet_of"] is not None
    got = {r.bucket_key: (r.goal_tweets, r.retweets) for r in jobs.retweet_share_per_bucket(spark, folder).collect()}
    assert got == {k: tuple(v) for k, v in per.items()}


def test_mentions_per_match(spark, folder, world):
    recs = brute.roster_records([r.content for r in jobs.table(spark, folder, "roster_files").where("roster_id = 1").collect()][0])
    al = brute.aliases(recs)
    dated = {lid: (None, None, r["text"].replace("\n", " ")) for lid, r in world["recs"].items() if r["created"] is not None}
    votes = brute.votes(dated, al)
    sched = jobs.table(spark, folder, "match_schedule").collect()
    want = {}
    for m in sched:
        lo, hi = m.kickoff - timedelta(minutes=15), m.kickoff + timedelta(minutes=150)
        c = Counter(v[2] for lid, v in votes.items() if lo <= world["recs"][lid]["created"] < hi)
        for i, (p, n) in enumerate(sorted(c.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:3]):
            want[(m.match_id, i + 1)] = (p, n)
    got = {(r.match_id, r.rank): (r.player, r.mentions) for r in jobs.player_mentions_per_match(spark, folder).collect()}
    assert got == want


def test_country_board_and_player_comparison(spark, folder, world):
    scorers, _, _, recs = _scorers(spark, folder, world)
    board = Counter(s for s, _ in scorers.values() if s != brute.SENTINEL)
    first_country = {}
    for _, name, country in recs:
        first_country.setdefault(name, country)
    per = defaultdict(lambda: [0, set()])
    for s, g in board.items():
        c = first_country.get(s)
        if c is not None:
            per[c][0] += g
            per[c][1].add(s)
    got = {r.country: (r.goals, r.scorers) for r in jobs.leaderboard_by_country(spark, folder).collect()}
    assert got == {c: (g, len(s)) for c, (g, s) in per.items()}
    official = Counter(g.player for g in jobs.table(spark, folder, "official_goals").collect() if g.kind != "own_goal")
    players = {p for p in set(official) | set(board) if official[p] > 0 or board[p] > 0}
    want = {p: (board[p], official[p], board[p] - official[p], 1 + sum(1 for q in players if official[q] > official[p])) for p in players}
    got = {r.player: (r.detected, r.official, r.diff, r.official_rank) for r in jobs.official_scorer_comparison(spark, folder).collect()}
    assert got == want


def _records_of(content):
    import regex

    recs = regex.split(r"\r\n|\r|\n", content)
    if recs and recs[-1] == "":
        recs = recs[:-1]
    return recs


def test_roster_audits(spark, folder):
    import regex

    rosters = {r.roster_id: r.content for r in jobs.table(spark, folder, "roster_files").collect()}
    want = set()
    for rid, content in rosters.items():
        seen = set()
        for i, rec in enumerate(_records_of(content), 1):
            if rec.strip() == "":
                want.add((rid, i, "blank"))
                continue
            fields = rec.split(";")
            if len(fields) != 3:
                want.add((rid, i, "field_count"))
            if any(f != f.strip() or "  " in f for f in fields):
                want.add((rid, i, "padded"))
            name = fields[0].strip()
            if name in seen:
                want.add((rid, i, "duplicate_name"))
            seen.add(name)
    got = {(r.roster_id, r.line_no, r.problem) for r in jobs.roster_validation(spark, folder).collect()}
    assert got == want

    recs = brute.roster_records(rosters[1])
    owners = {}
    count = Counter()
    for pos, name, _ in recs:
        toks = name.split(" ")
        pairs = [("surname", brute.normalize(toks[-1]))] + ([("first_name", brute.normalize(toks[0]))] if len(toks) >= 2 else [])
        for tier, alias in pairs:
            count[(alias, tier)] += 1
            owners.setdefault((alias, tier), (pos, name))
    surnames = {a for a, t in owners if t == "surname"}
    want = {k: (p, n, count[k] - 1, k[1] == "first_name" and k[0] in surnames) for k, (p, n) in owners.items()}
    got = {(r.alias, r.tier): (r.owner_pos, r.owner, r.shadowed, r.also_surname) for r in jobs.roster_alias_owners(spark, folder).collect()}
    assert got == want

    def triples(content):
        out = set()
        for rec in _records_of(content):
            if rec.strip() == "":
                continue
            f = [regex.sub(" {2,}", " ", x.strip()) for x in rec.split(";")]
            out.add((f[0], f[1] if len(f) > 1 else None, f[2] if len(f) > 2 else None))
        return out

    old, new = triples(rosters[1]), triples(rosters[2])
    want = {t + ("removed",) for t in old - new} | {t + ("added",) for t in new - old}
    got = {(r.player, r.country, r.position, r.change) for r in jobs.roster_revision_diff(spark, folder).collect()}
    assert got == want


def test_member_profile_on_lines(spark, folder, world):
    kinds = {str: "string", bool: "boolean", int: "number", float: "number", dict: "object", list: "array", type(None): "null"}
    want = Counter()
    for r in world["lines"]:
        shape, obj = brute.decode(r.value)
        if shape == "object":
            for k, v in obj.items():
                want[(k, kinds[type(v)])] += 1
    got = {(r.member, r.json_type): r.objects for r in jobs.json_member_profile(spark, folder).collect()}
    assert got == dict(want)


def test_reattribute_saved_lines(spark, folder):
    content = [r.content for r in jobs.table(spark, folder, "roster_files").where("roster_id = 2").collect()][0]
    al = brute.aliases(brute.roster_records(content))
    goal = {}
    for r in jobs.table(spark, folder, "goal_tweet_lines").collect():
        if "\t" not in r.value:
            continue
        key, rest = r.value.split("\t", 1)
        text = rest.split("\t", 1)[0]
        if text:
            goal[r.line_id] = (key, None, text)
    votes = brute.votes(goal, al)
    want = brute.elect((v[0], v[2]) for v in votes.values())
    got = {r.bucket_key: (r.scorer, r.votes) for r in jobs.reattribute_saved_goal_tweets(spark, folder).collect()}
    assert got == want


def test_attribution_in_match(spark, folder, world):
    recs = brute.roster_records([r.content for r in jobs.table(spark, folder, "roster_files").where("roster_id = 1").collect()][0])
    country = {pos: c for pos, _, c in recs}
    sched = jobs.table(spark, folder, "match_schedule").collect()
    al = brute.aliases(recs)
    names = {pos: name for pos, _, name, _ in [(p, t, n, a) for p, t, a, n in al]}
    per_line = defaultdict(list)
    for lid, pos, tier, _ in brute.mentions(world["goal"], al):
        ts = world["recs"][lid]["created"]
        playing = {c for m in sched if m.kickoff - timedelta(minutes=15) <= ts < m.kickoff + timedelta(minutes=150) for c in (m.home, m.away)}
        if country[pos] in playing:
            per_line[lid].append((0 if tier == "surname" else 1, pos))
    votes = [(world["goal"][lid][0], names[min(c)[1]]) for lid, c in per_line.items()]
    want = brute.elect(votes)
    got = {r.bucket_key: (r.scorer, r.votes) for r in jobs.attribute_scorers_in_match(spark, folder).collect()}
    assert got == want
