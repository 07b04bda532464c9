import math
import os

import pytest

from marquee.plans.features import run_film_features
from marquee.plans.replay import HISTORY_COLUMNS, run_forecast_replay


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_films_know_only_earlier_years(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    films = sorted((r.asDict() for r in run_film_features(spark, tables).collect()), key=lambda r: (r["year"], r["imdb_title_id"]))
    got = {r["imdb_title_id"]: r for r in run_forecast_replay(spark, tables).collect()}
    n, t = len(films), len(films) // 6
    assert t and len(got) == 5 * t
    items = lambda cell: cell.split(", ") if cell is not None else []
    errors, baseline = 0.0, 0.0
    for place in range(n - 5 * t, n):
        film = films[place]
        past = sorted((p for p in films if p["year"] < film["year"]), key=lambda p: (p["year"], p["pos"]))
        leads = [[p for p in past if a in items(p["actors"])] for a in (items(film["actors"]) + [None] * 3)[:3]]
        known = all(leads)
        expected = [sum(max(p["star_power"] for p in rows) for rows in leads) if known else None,
                    *[int(sum(p["actor1_films"] for p in rows[-5:]) / len(rows[-5:])) if rows else None for rows in leads],
                    sum(rows[-1]["prev_income"] for rows in leads) / 3 if known else None]
        for column, count in (("production_company", "company_films"), ("director", "director_films"), ("writer", "writer_films")):
            of = (lambda c: [c]) if column == "production_company" else items
            name = of(film[column])[0] if film[column] is not None else None
            expected.append(max((p[count] for p in past if name is not None and name in of(p[column])), default=None))
        row = got[film["imdb_title_id"]]
        fold = (place - (n - 5 * t)) // t
        assert row["fold"] == fold and [row[c] for c in HISTORY_COLUMNS] == pytest.approx(expected)
        assert row["actual"] == pytest.approx(10 ** film["gross"])
        start = n - (5 - fold) * t
        errors += abs(math.log10(row["forecast"] / row["actual"]))
        baseline += abs(sum(p["gross"] for p in films[:start]) / start - film["gross"])
    if n >= 500:
        assert errors < baseline
