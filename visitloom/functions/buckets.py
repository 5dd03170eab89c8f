"""The buckets into which sessions are counted, and the rounding of their shares."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class BucketScale:
    """Consecutive buckets of a whole-number column, starting at 1.

    `upper_edges` maps each label to the greatest value in its bucket, in rising order; None means unbounded.
    """

    measure: str
    upper_edges: Mapping[str, int | None]

    @property
    def labels(self) -> tuple[str, ...]:
        return tuple(self.upper_edges)

    @property
    def column(self) -> str:
        """The name of the column that `bucket` yields."""
        return f"{self.measure}_bucket"

    def bucket(self) -> Column:
        """The position of the measure's bucket in `labels`; null for a null, zero or negative measure."""
        cases = " ".join(
            f"WHEN {self.measure} {'>= 1' if edge is None else f'BETWEEN 1 AND {edge}'} THEN {position}"
            for position, edge in enumerate(self.upper_edges.values())
        )
        return F.expr(f"CASE {cases} END").alias(self.column)


# Seconds from a session's first action to its last.
VISIT_LENGTH = BucketScale(
    "visit_length",
    {
        "1s_3s": 3,
        "4s_6s": 6,
        "7s_9s": 9,
        "10s_30s": 30,
        "30s_60s": 60,
        "1m_3m": 180,
        "3m_10m": 600,
        "10m_30m": 1800,
        "30m": None,
    },
)

# Actions in a session.
STEP_LENGTH = BucketScale(
    "step_length", {"1_3": 3, "4_6": 6, "7_9": 9, "10_30": 30, "30_60": 60, "60": None}
)

SCALES = (VISIT_LENGTH, STEP_LENGTH)


def rounded_share(part: str, whole: str) -> Column:
    """Column `part` over column `whole`, the double's exact binary value rounded half-up to two places.

    3/40 is stored just below 0.075 and gives 0.07, where `round` reads the shortest decimal form and gives 0.08.
    Every share that can round above zero is a whole multiple of 2**-60, so scaling by 2**60 allows exact integer
    arithmetic. The result is null when `whole` is 0.
    """
    scaled = f"CAST(CAST(try_divide(`{part}`, `{whole}`) * {2**60} AS BIGINT) AS DECIMAL(20))"
    return F.expr(f"(({scaled} * 100 + {2**59}) DIV {2**60}) / 100")
