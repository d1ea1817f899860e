"""Business predicates: which visits are paid and which leads are purchases."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# utm_medium values of paid advertising, compared exactly (case and white
# space matter, so 'CPC' or ' cpc' is not paid).
PAID_MEDIA = ("cpc", "cpm", "cpa", "youtube", "cpp", "tg", "social")

# A lead is a purchase when its CRM status is "sold" (142) or its closing
# reason says the deal was carried out ("Успешно реализовано").
PURCHASE_STATUSES = (142,)
PURCHASE_REASONS = ("Успешно реализовано",)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_paid(medium="medium", media=PAID_MEDIA) -> Column:
    """True for a paid medium; null medium is not paid.

    An ``IN`` list over a plain column is pushed into the Parquet scan.
    """
    return _col(medium).isin(list(media))


def is_purchase(
    status_id="status_id",
    closing_reason="closing_reason",
    statuses=PURCHASE_STATUSES,
    reasons=PURCHASE_REASONS,
) -> Column:
    """True when the status or the exact closing reason marks a sale.

    Never null: a lead with neither a status nor a reason is not a purchase.
    """
    by_status = _col(status_id).isin(list(statuses))
    by_reason = _col(closing_reason).isin(list(reasons))
    return F.coalesce(by_status, F.lit(False)) | F.coalesce(by_reason, F.lit(False))
