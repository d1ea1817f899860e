"""The attribution rules and the campaign report in plain Python, row by row.

Written from the rules themselves, for tables small enough to compare every
click with every lead.  Rows are dictionaries.
"""

from collections import defaultdict

PAID = {"cpc", "cpm", "cpa", "youtube", "cpp", "tg", "social"}
TAGS = ("source", "medium", "campaign")
LEAD = ("created_at", "lead_id", "amount", "status_id", "closing_reason")


def nulls_last(values):
    return tuple((v is None, v if v is not None else 0) for v in values)


def first_lead(click, leads):
    """The earliest lead of the click's visitor that isn't before the click."""
    if click["visitor_id"] is None or click["visit_date"] is None:
        return None
    later = [x for x in leads.get(click["visitor_id"], []) if x["created_at"] >= click["visit_date"]]
    return min(later, key=lambda x: nulls_last(x[k] for k in LEAD), default=None)


def latest(clicks):
    """The latest click; one without a time counts as later than all others."""
    times = [c["visit_date"] for c in clicks]
    last = None if None in times else max(times)
    return min((c for c in clicks if c["visit_date"] == last), key=lambda c: nulls_last(c[t] for t in TAGS))


def earliest(clicks):
    """The earliest click; one without a time counts as later than all others."""
    return min(clicks, key=lambda c: nulls_last([c["visit_date"], *(c[t] for t in TAGS)]))


def row(click, lead):
    lead = lead or dict.fromkeys(LEAD)
    return (click["visitor_id"], click["visit_date"], *(click[t] for t in TAGS), lead["lead_id"], lead["created_at"], lead["amount"], lead["closing_reason"], lead["status_id"])


def grouped(rows):
    out = defaultdict(list)
    for r in rows:
        out[r["visitor_id"]].append(r)
    return out


def by_visitor(sessions, leads):
    """Each paid visitor's last click with its first later lead."""
    leads = grouped(leads)
    found = [latest(clicks) for clicks in grouped(s for s in sessions if s["medium"] in PAID).values()]
    return [row(click, first_lead(click, leads)) for click in found]


def by_first_click(sessions, leads):
    """Each paid visitor's first click with its first later lead."""
    leads = grouped(leads)
    found = [earliest(clicks) for clicks in grouped(s for s in sessions if s["medium"] in PAID).values()]
    return [row(click, first_lead(click, leads)) for click in found]


def by_lead(sessions, leads):
    """Each converting visitor's last click that has a later lead, with the first such lead."""
    leads, out = grouped(leads), []
    for clicks in grouped(s for s in sessions if s["medium"] in PAID).values():
        paired = [c for c in clicks if first_lead(c, leads)]
        if paired:
            out.append(row(latest(paired), first_lead(latest(paired), leads)))
    return out


def campaign_days(sessions, leads, feeds):
    """Visitors, leads, purchases and revenue by day and tags, once for each feed's cost."""
    days, costs = defaultdict(list), defaultdict(list)
    for r in by_visitor(sessions, leads):
        days[(r[1] and r[1].date(), *r[2:5])].append(r)
    for feed in feeds:
        spent = defaultdict(list)
        for ad in feed:
            spent[(ad["campaign_date"].date(), ad["utm_source"], ad["utm_medium"], ad["utm_campaign"])].append(ad["daily_spent"])
        for key, values in spent.items():
            known = [v for v in values if v is not None]
            costs[key].append(sum(known) if known else None)
    out = []
    for key, rows in days.items():
        sold = [r for r in rows if r[5] is not None and (r[8] == "Успешно реализовано" or r[9] == 142)]
        amounts = [r[7] for r in sold if r[7] is not None]
        revenue = None if len(sold) == len(rows) and not amounts else sum(amounts)
        counts = sum(r[0] is not None for r in rows), sum(r[5] is not None for r in rows), len(sold)
        for cost in (costs.get(key) if None not in key else None) or [None]:
            out.append((key[0], counts[0], *key[1:], cost, counts[1], counts[2], revenue))
    return out
