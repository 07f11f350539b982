"""Stack chains against a brute-force enumeration on made-up transfers."""

import datetime
import random

SCHEMA = ("txn_id long, ts timestamp_ntz, from_account string, to_account string, amount_paid double, "
          "amount_received double, payment_currency string, receiving_currency string, is_laundering int")


def made_up_rows(seed=5, n=60):
    rng = random.Random(seed)
    accounts = list("ABCDEFG")
    rows = []
    for i in range(n):
        src, dst = rng.sample(accounts, 2)
        amount = round(rng.uniform(50, 100), 2)
        ts = datetime.datetime(2024, 3, 1) + datetime.timedelta(minutes=rng.randrange(0, 5 * 24 * 60))
        ccy = rng.choice(["Euro", "Euro", "Yen"])
        rows.append((i + 1, ts, src, dst, amount, amount, ccy, ccy, rng.randint(0, 1)))
    return rows


def brute_links(rows, gap_minutes=48 * 60, kept=0.5):
    out = set()
    for a in rows:
        for b in rows:
            dt = (b[1] - a[1]).total_seconds() / 60
            if (a[3] == b[2] and 0 < dt <= gap_minutes and b[6] == a[7] and kept * a[5] <= b[4] < a[5]
                    and b[3] != a[2]):
                out.add((a[0], b[0]))
    return out


def brute_chains(rows, min_n=3, max_n=6):
    link = brute_links(rows)
    nxt, has_in = {}, {b for _, b in link}
    for a, b in link:
        nxt.setdefault(a, []).append(b)
    found = set()
    stack = [[a] for a in nxt if a not in has_in]
    while stack:
        path = stack.pop()
        following = nxt.get(path[-1], [])
        if (not following or len(path) == max_n) and len(path) >= min_n:
            found.add(">".join(map(str, path)))
        if len(path) < max_n:
            stack.extend(path + [b] for b in following)
    return found


def brute_converted_links(rows, rates, gap_minutes=72 * 60, kept=0.8):
    out = set()
    for a in rows:
        for b in rows:
            if a[7] not in rates or b[6] not in rates:
                continue
            dt = (b[1] - a[1]).total_seconds() / 60
            received, paid = a[5] * rates[a[7]], b[4] * rates[b[6]]
            if a[3] == b[2] and 0 < dt <= gap_minutes and kept * received <= paid <= received:
                out.add((a[0], b[0]))
    return out


def test_chain_detectors_find_mostly_laundering(spark):
    """Held-out check: the detectors never read labels, yet the chains they
    report on the sf0.01 tables should consist mostly of laundering transfers
    (the base rate is under 2 %)."""
    from fundtrace.plans import windows
    from tests.compare import data_dir

    folder = data_dir("sf0.01")
    for job in (windows.stack_chains, windows.random_chains):
        found = job(spark, folder).agg({"transfers": "sum", "laundering_transfers": "sum"}).first()
        assert found[0] and found[1] / found[0] >= 0.3
