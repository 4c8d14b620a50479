"""Search rules on scripted scores (no Spark): ties, moves, pinning, plateau, NaN."""

from __future__ import annotations

import math

from colsift.operators.search import SearchSettings, run_searches, seeded_order, start_subset

CANDS = ("a", "b", "c", "d", "e")


def scripted(scores: dict[str, float], default: float = 0.9):
    def scorer(requests):
        out = {}
        for g, subset, _ in requests:
            key = "".join(sorted(CANDS[i] for i in subset))
            out[(g, subset)] = scores.get(key, default)
        return out
    return scorer


def trace(start, scores, **kw):
    settings = SearchSettings(CANDS, initial=tuple(start), **kw)
    counted = []
    base = scripted(scores)

    def scorer(requests):
        counted.extend(requests)
        return base(requests)
    res = run_searches({0: settings}, scorer)[0]
    return ["".join(settings.features(t.subset)) for t in res.trace], res, counted


def test_tie_with_current_stops():
    path, _, _ = trace("a", {"a": 0.5, "ab": 0.5})
    assert path == ["a"]


def test_tie_between_neighbours_goes_to_earlier_candidate():
    path, _, _ = trace("a", {"a": 0.5, "ab": 0.4, "ac": 0.4})
    assert path == ["a", "ab"]


def test_scores_within_tolerance_are_equal():
    path, _, _ = trace("a", {"a": 0.5, "ab": 0.4 + 5e-10, "ac": 0.4})
    assert path == ["a", "ab"]


def test_drop_move():
    path, _, _ = trace("ab", {"ab": 0.5, "b": 0.3})
    assert path == ["ab", "b"]


def test_pinned_column_is_never_dropped():
    path, res, _ = trace("ab", {"ab": 0.5, "b": 0.3}, pinned=("a",))
    assert path == ["ab"]
    assert all(0 in s for s in res.scored)


def test_plateau_stops_before_moving():
    scores = {"a": 0.5, "ab": 0.4999, "abc": 0.4998, "abcd": 0.4997, "abcde": 0.1}
    path, res, counted = trace("a", scores)
    assert path == ["a", "ab", "abc", "abcd"]
    assert len(res.scored) == 16
    assert len(counted) == 16


def test_no_plateau_when_improvement_is_large():
    scores = {"a": 0.5, "ab": 0.499, "abc": 0.498, "abcd": 0.497, "abcde": 0.1}
    path, _, _ = trace("a", scores)
    assert path == ["a", "ab", "abc", "abcd", "abcde"]


def test_nan_neighbour_never_wins():
    path, _, _ = trace("a", {"a": 0.5, "ab": 0.4, "ac": math.nan})
    assert path == ["a", "ab"]


def test_each_subset_scored_once_and_scores_fall():
    scores = {"": 0.6, "a": 0.5, "ab": 0.45, "abd": 0.41, "bd": 0.40, "d": 0.42}
    path, res, counted = trace("a", scores)
    keys = [(g, s) for g, s, _ in counted]
    assert len(keys) == len(set(keys))
    steps = [t.score for t in res.trace]
    assert all(x > y for x, y in zip(steps, steps[1:]))
    for s1, s2 in zip(res.trace, res.trace[1:]):
        assert len(s1.subset ^ s2.subset) == 1


def test_seeded_start_takes_a_third_of_free_candidates_by_md5():
    settings = SearchSettings(CANDS, pinned=("e",), seed=7)
    start = start_subset(settings)
    free = ["a", "b", "c", "d"]
    expected = set(seeded_order(free, 7)[:2]) | {"e"}
    assert {CANDS[i] for i in start} == expected


def test_unknown_initial_name_is_an_error():
    settings = SearchSettings(CANDS, initial=("A",))
    res = run_searches({0: settings}, scripted({}))[0]
    assert res.error and "initial" in res.error


def test_replay_gives_same_path_without_scoring():
    scores = {"a": 0.5, "ab": 0.45, "abc": 0.44, "abcd": 0.3}
    settings = SearchSettings(CANDS, initial=("a",))
    first = run_searches({0: settings}, scripted(scores))[0]
    known = {s: sc for s, (_, sc) in first.scored.items()}

    def refuse(requests):
        raise AssertionError("replayed search must not score")
    again = run_searches({0: settings}, refuse, replay={0: known})[0]
    assert [t.subset for t in again.trace] == [t.subset for t in first.trace]
