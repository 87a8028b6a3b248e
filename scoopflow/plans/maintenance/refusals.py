"""Identify the requests a maintenance job rejected, and fail on them in strict mode."""

from pyspark.sql import DataFrame

from scoopflow.functions.sql import literals
from scoopflow.model import RuleViolation
from scoopflow.workspace import save_iteration

SUCCESS_OUTCOMES = ("applied", "moved", "unchanged", "deleted")
# A request for a row that does not exist is a no-op, not a rejection.
NOT_FOUND_OUTCOMES = ("not_found", "unknown_order", "unknown_person", "unknown_key")


class RejectedRequestsError(RuleViolation):
    """Raised in strict mode; ``requests`` has each rejected ``request_id``, ``kind`` and ``reason``."""

    def __init__(self, requests: DataFrame, n_refused: int):
        first = requests.orderBy("request_id").first()
        super().__init__(
            f"{n_refused} requests were refused, first {first[0]} as {first.reason}"
        )
        self.requests = requests
        self.n_refused = n_refused


def get_rejected_requests(report: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the rejected requests from a job report that has one row per request or per target."""
    rejected = report.where(
        f"outcome NOT IN ({literals(SUCCESS_OUTCOMES + NOT_FOUND_OUTCOMES)})"
    )
    join_key = report.columns[0]
    reasons = rejected.selectExpr(join_key, "outcome AS reason")
    return requests.join(reasons, join_key).select("request_id", "kind", "reason")


def raise_if_rejected(rejected: DataFrame) -> None:
    """Raise ``RejectedRequestsError`` if ``rejected`` is not empty."""
    rejected, n_rejected = save_iteration(rejected)
    if n_rejected:
        raise RejectedRequestsError(rejected, n_rejected)
