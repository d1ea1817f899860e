"""Relational building blocks of last-paid-click attribution."""

from clickcredit.operators.attribution import (
    attach_first_lead,
    attribute_leads,
    attribute_visitors,
    first_click_attribution,
)
from clickcredit.operators.clicks import (
    LEAD_ORDER,
    RECENCY_ORDER,
    click_lead_left_join,
    click_lead_pairs,
    latest_paid_session,
    paid_sessions,
    recency_rank,
)
from clickcredit.operators.funnel import campaign_funnel, period_funnel
from clickcredit.operators.spend import (
    attach_spend,
    combined_spend,
    daily_spend,
    daily_spend_by_feed,
)

__all__ = [
    "LEAD_ORDER",
    "RECENCY_ORDER",
    "attach_first_lead",
    "attach_spend",
    "attribute_leads",
    "attribute_visitors",
    "campaign_funnel",
    "click_lead_left_join",
    "click_lead_pairs",
    "combined_spend",
    "daily_spend",
    "daily_spend_by_feed",
    "first_click_attribution",
    "latest_paid_session",
    "paid_sessions",
    "period_funnel",
    "recency_rank",
]
