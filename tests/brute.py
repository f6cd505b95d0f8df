"""Straightforward sequential versions of order-sensitive jobs, for tests."""

from __future__ import annotations

from collections import defaultdict


def reconcile(pays, receipts):
    """pays: (seq, order_id, tx_id, ts); receipts: (seq, tx_id, pay_channel, ts).

    Returns (matches, unmatched) following the one-waiting-row-per-side rule.
    """
    events = defaultdict(list)
    for seq, order_id, tx, ts in pays:
        events[tx].append((seq, 0, (seq, order_id, tx, ts)))
    for seq, tx, ch, ts in receipts:
        events[tx].append((seq, 1, (seq, tx, ch, ts)))
    matches, unmatched = [], []
    for tx, evs in events.items():
        evs.sort(key=lambda e: (e[0], e[1]))
        waiting = None
        for seq, side, row in evs:
            if waiting is not None and waiting[1] != side:
                p, r = (waiting[2], row) if side == 1 else (row, waiting[2])
                matches.append((tx, p[1], p[0], p[3], r[0], r[3], r[2]))
                waiting = None
            else:
                if waiting is not None:
                    unmatched.append(("pay" if waiting[1] == 0 else "receipt", waiting[0], tx, waiting[2][-1], True))
                waiting = (seq, side, row)
        if waiting is not None:
            unmatched.append(("pay" if waiting[1] == 0 else "receipt", waiting[0], tx, waiting[2][-1], False))
    return matches, unmatched


def rising_alerts(rows, duration):
    """rows: (seq, id, ts, vc) with vc not null. Sequential per-key timer simulation."""
    by_key = defaultdict(list)
    for seq, key, ts, vc in rows:
        by_key[key].append((ts, seq, vc))
    out = []
    for key, evs in by_key.items():
        evs.sort()
        prev, deadline, armed = None, None, None
        for ts, seq, vc in evs:
            if deadline is not None and deadline <= ts:
                out.append((key, deadline, armed))
                deadline = None
            if prev is None or vc > prev:
                if deadline is None:
                    deadline, armed = ts + duration, seq
            else:
                deadline = None
            prev = vc
        if deadline is not None:
            out.append((key, deadline, armed))
    return out


def kept_by_watermark(rows, delay):
    """rows: tuples starting (seq, ..., ts) in any order; keep those not late under a shared per-row watermark.

    A row is late when its ts is more than ``delay`` below the largest ts of
    rows with a smaller seq. Repeated seqs are kept once.
    """
    out, best, seen = [], None, set()
    for r in sorted(rows, key=lambda r: r[0]):
        if r[0] in seen:
            continue
        seen.add(r[0])
        ts = r[-1]
        if best is None or best - ts <= delay:
            out.append(r)
        best = ts if best is None else max(best, ts)
    return out


def sessions(rows, gap, delay):
    """rows: (seq, id, ts, vc). Sessions that close for good as the largest earlier ts passes them by ``delay``."""
    open_, out, latest = defaultdict(list), [], float("-inf")
    for _, key, ts, vc in sorted(rows, key=lambda r: r[0]):
        clock = latest - delay
        for id_, held in open_.items():
            out += [(id_, *s) for s in held if s[1] <= clock]
            open_[id_] = [s for s in held if s[1] > clock]
        latest = max(latest, ts)
        touched = [s for s in open_[key] if s[0] <= ts + gap and ts <= s[1]]
        if touched or ts + gap > clock:
            parts = [*touched, (ts, ts + gap, 1, vc)]
            levels = [s[3] for s in parts if s[3] is not None]
            open_[key] = [s for s in open_[key] if s not in touched] + [
                (min(s[0] for s in parts), max(s[1] for s in parts), sum(s[2] for s in parts), sum(levels) if levels else None)]
    return out + [(id_, *s) for id_, held in open_.items() for s in held]
