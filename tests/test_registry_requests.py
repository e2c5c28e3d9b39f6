"""Applying all form submissions at once equals applying them one by one."""

import datetime as dt
import re

import pytest

from roadlens.operators import registry as reg
from roadlens.sources import read_table
from tests.helpers import data_dir, duck

UTC = dt.timezone.utc


def _int(s):
    s = None if s is None else s.strip(" ")
    return int(s) if s is not None and re.fullmatch(r"[+-]?[0-9]{1,18}", s) else None


def _time(s):
    if s is None:
        return None
    s = s.strip(" ")
    if re.fullmatch(r"[0-9]{1,11}", s):
        return dt.datetime.fromtimestamp(int(s), UTC).replace(tzinfo=None)
    if re.fullmatch(r"[0-9]{12,14}", s):
        return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=int(s))
    if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", s):
        try:
            return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None
    return None


def _naive(t):
    return None if t is None else t.astimezone(UTC).replace(tzinfo=None)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_apply_in_order(spark, scale):
    folder = data_dir(scale)
    con = duck(folder)
    rows = [[c, car, rule, _naive(t), cl] for c, car, rule, t, cl in
            con.execute("SELECT * FROM violations").fetchall()]
    keys = {(r[1], r[2], r[3]) for r in rows if None not in (r[1], r[2], r[3])}
    car_ids = {i for (i,) in con.execute("SELECT id FROM cars").fetchall()}
    n_cars = len(car_ids)
    reqs = con.execute("SELECT kind, car, violation FROM registry_requests "
                       "ORDER BY submitted_at, request_id").fetchall()
    for kind, car, v in reqs:
        kind = kind.strip(" ").lower()
        v = v or {"camera": None, "car": None, "rule": None, "time": None}
        if kind == "add_car":
            cid = car["id"].strip(" ") if car and car["id"] is not None else None
            if cid and re.fullmatch(r"[0-9]{1,18}", cid) and int(cid) not in car_ids:
                car_ids.add(int(cid))
        elif kind == "add_violation":
            k = (_int(v["car"]), _int(v["rule"]), _time(v["time"]))
            if None not in k and k not in keys:
                keys.add(k)
                rows.append([v["camera"], *k, False])
        elif kind == "clear_violation":
            k = (_int(v["car"]), _int(v["rule"]), _time(v["time"]))
            if None not in k:
                for r in rows:
                    if (r[1], r[2], r[3]) == k:
                        r[4] = True
        elif kind == "clear_all":
            for r in rows:
                r[4] = True
    t = {n: read_table(spark, folder, n) for n in
         ["camera", "camera_group", "cars", "rules", "violations", "registry_requests"]}
    current = reg.Registry(t["camera"], t["camera_group"], t["cars"], t["rules"], t["violations"])
    nxt, _ = reg.apply_requests(current, t["registry_requests"])
    got = sorted((tuple(r) for r in nxt.violations.collect()), key=repr)
    assert got == sorted((tuple(r) for r in rows), key=repr)
    assert nxt.cars.count() == n_cars + len(car_ids) - n_cars
