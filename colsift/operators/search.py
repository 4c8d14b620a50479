"""Stepwise column selection: steepest-descent add-one / drop-one search.

The search starts from a subset (a given list, or the pinned columns plus a
seeded third of the free candidates), scores every subset one toggle away,
and moves to the best one while it is strictly better, until a local optimum
or a plateau.  It is a wrapper-style selection (Kohavi and John, 1997).

Rules, all deterministic:

* a round scores the start (round 0 only) and the neighbours of the current
  subset that no earlier round scored; only those compete for the move;
* scores within ``tie_tol`` are equal; the lowest wins, ties going to the
  earlier candidate; a non-finite score never wins;
* the search moves only when the winner is below the current score;
* before moving from step ``k >= patience`` it stops when
  ``score[k - patience] - score[k] < min_improvement``.

Several independent searches (one per segment, say) advance in lock step so
that each round is scored in one batch of Spark jobs whatever their number.
Scores come from a ``scorer`` callable; an optional log replays scores that
an interrupted run already computed, so a restarted search repeats the same
path without refitting.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Hashable, Mapping, Sequence
from dataclasses import dataclass, field

Subset = frozenset  # of candidate indices


@dataclass(frozen=True)
class SearchSettings:
    candidates: tuple[str, ...]
    pinned: tuple[str, ...] = ()
    initial: tuple[str, ...] | None = None
    seed: int = 0
    patience: int = 3
    min_improvement: float = 0.0005
    tie_tol: float = 1e-9

    def validate(self) -> None:
        if not self.candidates:
            raise ValueError("no candidates to select from")
        if len(set(self.candidates)) != len(self.candidates):
            raise ValueError(f"repeated candidate names: {list(self.candidates)}")
        names = set(self.candidates)
        bad = [p for p in self.pinned if p not in names]
        if bad:
            raise ValueError(f"pinned names that are not candidates: {bad}")
        if self.initial is not None:
            bad = [p for p in self.initial if p not in names]
            if bad:
                raise ValueError(f"initial names that are not candidates: {bad}")

    @property
    def pinned_idx(self) -> frozenset[int]:
        return frozenset(self.candidates.index(p) for p in self.pinned)

    def free_idx(self) -> list[int]:
        pinned = self.pinned_idx
        return [i for i in range(len(self.candidates)) if i not in pinned]

    def features(self, subset: Subset) -> list[str]:
        return [self.candidates[i] for i in sorted(subset)]


def seeded_order(names: Sequence[str], seed: int) -> list[str]:
    """Names by ascending MD5 hex digest of '<seed>:<name>'."""
    return sorted(names, key=lambda n: (hashlib.md5(f"{seed}:{n}".encode()).hexdigest(), n))


def start_subset(settings: SearchSettings) -> Subset:
    """The given initial list plus pinned, else pinned plus a seeded third."""
    settings.validate()
    pinned = settings.pinned_idx
    if settings.initial is not None:
        return frozenset(settings.candidates.index(n) for n in settings.initial) | pinned
    free = [settings.candidates[i] for i in settings.free_idx()]
    take = math.ceil(len(free) / 3)
    chosen = seeded_order(free, settings.seed)[:take]
    return frozenset(settings.candidates.index(n) for n in chosen) | pinned


def neighbours(settings: SearchSettings, subset: Subset) -> list[tuple[int, Subset]]:
    """(toggled index, subset) for every free candidate, in candidate order."""
    return [(i, subset ^ {i}) for i in settings.free_idx()]


@dataclass
class TraceRow:
    step: int
    subset: Subset
    score: float


@dataclass
class SearchResult:
    settings: SearchSettings
    trace: list[TraceRow] = field(default_factory=list)
    scored: dict = field(default_factory=dict)      # subset -> (round, score or None)
    stop: str = ""
    error: str | None = None

    def trace_rows(self) -> list[tuple]:
        return [(t.step, self.settings.features(t.subset), len(t.subset), t.score)
                for t in self.trace]

    def scored_rows(self) -> list[tuple]:
        on_path = {t.subset for t in self.trace}
        return [(rnd, self.settings.features(s), score, s in on_path)
                for s, (rnd, score) in sorted(self.scored.items(),
                                              key=lambda kv: (kv[1][0], sorted(kv[0])))]


def _finite(x) -> bool:
    return x is not None and isinstance(x, float) and math.isfinite(x)


# scorer(requests) -> {(group, subset): score or None}; requests carry the
# subset whose fit can warm-start each request (itself for the start), or None.
Scorer = Callable[[list[tuple[Hashable, Subset, Subset | None]]], Mapping]


@dataclass
class _State:
    result: SearchResult
    current: Subset
    pending: list[tuple[int | None, Subset]]
    round: int = 0
    done: bool = False


def run_searches(groups: Mapping[Hashable, SearchSettings], scorer: Scorer,
                 replay: Mapping[Hashable, Mapping[Subset, float | None]] | None = None,
                 on_round: Callable[[Hashable, int, list[tuple[Subset, float | None]],
                                     list[TraceRow]], None] | None = None
                 ) -> dict[Hashable, SearchResult]:
    """Run one search per group in lock step; see the module docstring.

    ``replay`` holds already known scores per group (from an interrupted
    run); ``on_round`` is called after each group's round is scored, with the
    newly scored subsets and the trace so far, so callers can persist them.
    """
    replay = replay or {}
    states: dict[Hashable, _State] = {}
    for g, settings in groups.items():
        res = SearchResult(settings)
        try:
            start = start_subset(settings)
        except ValueError as exc:
            res.error = str(exc)
            res.stop = "error"
            states[g] = _State(res, frozenset(), [], done=True)
            continue
        pending = [(None, start)] + [(i, s) for i, s in neighbours(settings, start) if s != start]
        states[g] = _State(res, start, pending)

    while True:
        live = {g: st for g, st in states.items() if not st.done}
        if not live:
            break
        requests = []
        for g, st in live.items():
            known = replay.get(g, {})
            for _, s in st.pending:
                if s not in known:
                    requests.append((g, s, st.current))
        fresh = scorer(requests) if requests else {}
        for g, st in live.items():
            known = replay.get(g, {})
            res = st.result
            new_rows = []
            for _, s in st.pending:
                score = known[s] if s in known else fresh.get((g, s))
                score = float(score) if score is not None else None
                if score is not None and not math.isfinite(score):
                    score = None
                res.scored[s] = (st.round, score)
                new_rows.append((s, score))
            if st.round == 0:
                start_score = res.scored[st.current][1]
                if not _finite(start_score):
                    res.error = "the start subset has no finite score"
                    res.stop = "error"
                    st.done = True
                    if on_round:
                        on_round(g, st.round, new_rows, res.trace)
                    continue
                res.trace.append(TraceRow(0, st.current, start_score))
            st.done, st.current, st.pending = _decide(st)
            if on_round:
                on_round(g, st.round, new_rows, res.trace)
            st.round += 1
    return {g: st.result for g, st in states.items()}


def _decide(st: _State):
    res, s = st.result, st.result.settings
    contenders = [(i, sub) for i, sub in st.pending if i is not None]
    scored = [(i, sub, res.scored[sub][1]) for i, sub in contenders
              if _finite(res.scored[sub][1])]
    if not scored:
        res.stop = "no finite neighbour"
        return True, st.current, []
    low = min(sc for _, _, sc in scored)
    winner = min((t for t in scored if t[2] <= low + s.tie_tol), key=lambda t: t[0])
    current_score = res.trace[-1].score
    if not winner[2] < current_score - s.tie_tol:
        res.stop = "local optimum"
        return True, st.current, []
    k = len(res.trace) - 1
    if k >= s.patience and res.trace[k - s.patience].score - res.trace[k].score < s.min_improvement:
        res.stop = "plateau"
        return True, st.current, []
    new = winner[1]
    res.trace.append(TraceRow(k + 1, new, winner[2]))
    pending = [(i, sub) for i, sub in neighbours(s, new) if sub not in res.scored]
    if not pending:
        res.stop = "no unseen neighbour"
        return True, new, []
    return False, new, pending
