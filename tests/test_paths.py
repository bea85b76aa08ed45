"""Category paths against every subsequence of every session, on clicks made up for the test."""

import datetime as dt
import itertools
import random
from collections import Counter

from storefront.operators import etl, paths
from tests import fixtures

CATALOGUE = [(1, "A", "a", None), (2, "B", "b", None), (3, "C", "c", None), (4, None, "d", None), (5, "A", "e", None), (5, "B", "e", None), (5, "B", "e", None)]


def test_paths_equal_all_subsequences(spark):
    draw = random.Random(3)
    start = dt.datetime(2024, 3, 1)
    clicks, held, with_path = [], Counter(), 0
    categories = {p: {c for q, c, *_ in CATALOGUE if q == p and c} for p in range(1, 7)}
    for visitor in range(250):
        for session in range(draw.randrange(3)):
            times = [start + dt.timedelta(days=session, minutes=20 * draw.randrange(1 + draw.randrange(6))) for _ in range(draw.randrange(7))]
            times = sorted(t for i, t in enumerate(sorted(times)) if t - min(times) <= dt.timedelta(minutes=20 * i))
            at = {}
            for t in times:
                product = draw.randrange(1, 7)
                clicks += [(visitor, product, str(t), 1)] * draw.randrange(1, 3)
                at.setdefault(t, set()).update(categories[product])
            runs, last = [[]], None  # twenty minutes keep a session together, forty part it
            for t in sorted(at):
                if last and t - last >= dt.timedelta(minutes=30):
                    runs.append([])
                runs[-1].append(at[t])
                last = t
            for run in runs:
                steps = [s for s in run if s]
                found = {path for n in range(2, len(steps) + 1) for some in itertools.combinations(steps, n) for path in itertools.product(*some)}
                held.update(found)
                with_path += bool(found)
    assert with_path > 50
    typed = etl.clean_clicks(etl.type_clicks(fixtures.click_log(spark, clicks)))
    for share in (0.01, 0.1):
        got = {tuple(r.path): r.sessions for r in paths.common_paths(typed, fixtures.products(spark, CATALOGUE), share).collect()}
        assert got == {path: n for path, n in held.items() if n / with_path >= share}


def test_no_clicks_give_no_paths(spark):
    typed = etl.type_clicks(fixtures.click_log(spark).limit(0))
    assert paths.common_paths(typed, fixtures.products(spark)).count() == 0
