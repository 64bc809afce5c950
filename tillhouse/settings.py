"""Business rules that the models take as parameters."""

import json
from dataclasses import asdict, dataclass
from datetime import date
from typing import Self

# Order line statuses, in lifecycle order.
ORDER_STATUSES = (
    "processing",
    "approved",
    "invoiced",
    "shipped",
    "delivered",
    "completed",
    "cancelled",
)
# Statuses included in the daily revenue mart.
REVENUE_STATUSES = ("completed", "shipped")
# Statuses included in the registered gross revenue metric.
BOOKED_STATUSES = ("delivered", "shipped", "invoiced", "approved")
# A customer stays active for this many days after a purchase.
INACTIVE_DAYS = 90


@dataclass(frozen=True)
class ModelSettings:
    """Parameters that, together with the raw data, fully determine the model output.

    ``as_of`` is used instead of the current date so that builds are reproducible.
    """

    as_of: date
    inactive_days: int = INACTIVE_DAYS
    revenue_statuses: tuple[str, ...] = REVENUE_STATUSES

    def to_json(self) -> str:
        return json.dumps(asdict(self), default=date.isoformat)

    @classmethod
    def from_json(cls, text: str) -> Self:
        values = json.loads(text)
        return cls(
            date.fromisoformat(values["as_of"]),
            values["inactive_days"],
            tuple(values["revenue_statuses"]),
        )
