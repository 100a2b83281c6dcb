"""Row-by-row reference implementation in plain Python, independent of the library's code."""

from __future__ import annotations

import hashlib
import math
import re
from collections import defaultdict
from collections.abc import Hashable, Iterable, Sequence
from datetime import UTC, datetime, timedelta
from operator import itemgetter
from types import SimpleNamespace

import numpy as np
import pyarrow.parquet as pq

EFFECT_KEYS = ("movie_id", "user_id", "genres", "year", "delay")


def catalog(data_dir: str) -> dict[int, dict]:
    return {
        row["movie_id"]: row
        for row in pq.read_table(f"{data_dir}/movies.parquet").to_pylist()
    }


def is_finite(row: dict) -> bool:
    return row["rating"] is not None and math.isfinite(row["rating"])


def read_finite_rows(data_dir: str, table: str = "ratings") -> list[dict]:
    return list(filter(is_finite, read_featured_rows(data_dir, table)))


def read_new_rating_rows(data_dir: str) -> list[dict]:
    """Read the feed events that have a finite rating, deduplicated by event ID."""
    return list(
        {
            row["event_id"]: row for row in read_finite_rows(data_dir, "rating_feed")
        }.values()
    )


def read_featured_rows(data_dir: str, table: str = "ratings") -> list[dict]:
    """Read a table's rows and add their features, including the week-based ``weekly_delay``."""
    movies = catalog(data_dir)
    rows = pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    for row in rows:
        movie = movies.get(row["movie_id"], {})
        year_match = re.search(
            r" \( *(-?[0-9]+) *\)\Z", (movie.get("title") or "").strip()
        )
        year = _int32_or_none(int(year_match[1])) if year_match else None
        row |= {
            "title": movie.get("title"),
            "genres": movie.get("genres"),
            "year": year,
        }
        row |= dict.fromkeys(["review_year", "delay", "weekly_delay"])
        if row["ts"] is None:
            continue
        rated_at = datetime.fromtimestamp(row["ts"], UTC)
        row["review_year"] = (rated_at + timedelta(hours=12)).year
        if year is not None:
            shifted = rated_at + timedelta(days=3.5)
            nearest_sunday = shifted - timedelta(days=shifted.isoweekday() % 7)
            row["delay"] = _int32_or_none(row["review_year"] - year)
            row["weekly_delay"] = _int32_or_none(nearest_sunday.year - year)
    return rows


def with_weekly_delay(rows: list[dict]) -> list[dict]:
    return [row | {"delay": row["weekly_delay"]} for row in rows]


def split(rows: list[dict]) -> tuple[list[dict], list[dict], list[dict]]:
    """Split rows into training, test and holdout sets."""
    sampled, dev = split_rows(rows, "holdout", 10)
    users = {row["user_id"] for row in dev}
    movies = {row["movie_id"] for row in dev}
    holdout = []
    for row in sampled:
        (
            holdout if row["user_id"] in users and row["movie_id"] in movies else dev
        ).append(row)
    test, train = split_rows(dev, "tune", 5)
    return train, test, holdout


def mean(rows: list[dict]) -> float:
    return sum(row["rating"] for row in rows) / len(rows)


def groups(rows: Iterable[dict], *keys: str) -> dict[Hashable, list[dict]]:
    """Group rows by one key's value, or by a tuple of values when given several keys."""
    grouped = defaultdict(list)
    for row in rows:
        grouped[itemgetter(*keys)(row)].append(row)
    return dict(grouped)


def explode_genres(rows: Iterable[dict]) -> list[dict]:
    """Explode each row into one row per distinct ``genre`` of its movie."""
    return [
        row | {"genre": genre}
        for row in rows
        for genre in set((row["genres"] or "").split("|")) - {""}
    ]


def compute_rmse(residuals: Sequence[float]) -> float | None:
    return math.sqrt(np.mean(np.square(residuals))) if residuals else None


def local_coefficients(x: np.ndarray, x0: float, span: float) -> np.ndarray:
    """Compute each point's weight in the LOESS fit at ``x0``, using an SVD pseudoinverse."""
    distance = np.abs(x - x0)
    bandwidth = np.sort(distance)[math.floor(span * len(x)) - 1]
    sqrt_weight = np.clip(1 - (distance / bandwidth) ** 3, 0, None) ** 1.5
    nearest = x[distance.argmin()]
    design = np.vander(x - nearest, 3) * sqrt_weight[:, None]
    scale = np.linalg.norm(design, axis=0)
    return (
        (np.vander([x0 - nearest], 3)[0] / scale)
        @ np.linalg.pinv(design / scale)
        * sqrt_weight
    )


def local_regression(x: np.ndarray, y: np.ndarray, span: float) -> SimpleNamespace:
    """Compute the LOESS ``fit`` and ``se`` on an 80-point ``grid``, using the full hat matrix."""
    grid = np.linspace(x.min(), x.max(), 80)
    hat, grid_hat = (
        np.array([local_coefficients(x, x0, span) for x0 in xs]) for xs in (x, grid)
    )
    residual_dof = len(x) - 2 * hat.trace() + (hat**2).sum()
    se = np.sqrt(((y - hat @ y) ** 2).sum() / residual_dof * (grid_hat**2).sum(axis=1))
    return SimpleNamespace(grid=grid, fit=grid_hat @ y, se=se, freedom=residual_dof)


class ReferenceModel:
    """Fits effects sequentially. The delay effect ignores the year effect unless ``chained``."""

    def __init__(
        self,
        rows: list[dict],
        lam: float | dict[str, float] = 5,
        mu: float | None = None,
        keys: Sequence[str] = EFFECT_KEYS,
        chained: bool = False,
    ):
        self.mu = mean(rows) if mu is None else mu
        self.effects = {}
        for key in keys:
            prior_keys = [
                name
                for name in self.effects
                if chained or (name, key) != ("year", "delay")
            ]
            residuals = defaultdict(list)
            for row in rows:
                explained = sum(self.effects[name][row[name]] for name in prior_keys)
                residuals[row[key]].append(row["rating"] - self.mu - explained)
            shrinkage = lam[key] if isinstance(lam, dict) else lam
            self.effects[key] = {
                value: sum(group) / (len(group) + shrinkage)
                for value, group in residuals.items()
            }

    def knows(self, row: dict) -> bool:
        return all(row[key] in effects for key, effects in self.effects.items())

    def predict(self, row: dict) -> float:
        return self.mu + sum(
            effects.get(row[key], 0) for key, effects in self.effects.items()
        )

    def score(self, rows: list[dict]) -> tuple[float | None, int]:
        """Return the RMSE and count of the rows whose key values were all seen in training."""
        errors = [row["rating"] - self.predict(row) for row in rows if self.knows(row)]
        return compute_rmse(errors), len(errors)


def _int32_or_none(number: int) -> int | None:
    return number if -(2**31) <= number < 2**31 else None


def split_rows(
    rows: list[dict], salt: str, one_in_n: int
) -> tuple[list[dict], list[dict]]:
    def sort_key(row: dict) -> tuple[str, float]:
        parts = [salt, 1, row["user_id"], row["movie_id"], row["ts"]]
        text = ":".join(str(part) for part in parts if part is not None)
        return hashlib.md5(text.encode()).hexdigest(), row["rating"]

    quartiles = np.unique(
        np.quantile([row["rating"] for row in rows], [0, 0.25, 0.5, 0.75, 1])
    )
    strata = defaultdict(list)
    sampled = []
    remaining = []
    for row in sorted(rows, key=sort_key):
        strata[sum(row["rating"] > bound for bound in quartiles[1:])].append(row)
    for stratum in strata.values():
        n_sampled = math.ceil(len(stratum) / one_in_n)
        sampled += stratum[:n_sampled]
        remaining += stratum[n_sampled:]
    return sampled, remaining
