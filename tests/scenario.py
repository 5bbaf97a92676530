"""Tracking tables of a few visits, made up so that every result can be worked out by hand.

| Session | Visit |
| --- | --- |
| 1 | A web visit by link L1 that buys twice; a third view without a session id lies 120.9 s after the second |
| 2 | An app visit of an exported account, signed out on its second screen; a third screen lies 121 s after that |
| 3 | Only a press, so no session |
| 4 | A web view, and a press after the session's last view |
| 5 | Eight days later: back to the first step, then checkout and purchase |
| 6 | Checkout by link L1 without a purchase |
"""

from datetime import datetime

from clickpath.sources.schemas import RAW_TABLES


def at(time, day=1):
    hours, minutes, seconds = time.split(":")
    whole, _, tenths = seconds.partition(".")
    return datetime(2024, 1, day, int(hours), int(minutes), int(whole), int(tenths or 0) * 100_000)


def row(device, session, user, time, **values):
    return {"anonymous_id": device, "context_session_id": session, "user_id": user, "timestamp": time, "received_at": time, **values}


ROWS = {
    "page_views": [
        row("a1", 1, "u1", at("10:00:00"), id="e1", name="/onboarding", branch_link="L1", context_traits_email="e1@x.org"),
        row("a1", 1, "u1", at("10:01:00"), id="e2", name="/Onboarding/Loading"),
        row("a1", None, "u1", at("10:03:00.9"), id="e3", name="/onboarding/close"),
        row("a4", 4, "u4", at("13:00:00"), id="e8", name="/onboarding"),
        row("a5", 5, "u5", at("09:00:00", 9), id="e10", name="/onboarding"),
        row("a5", 5, "u5", at("09:00:20", 9), id="e11", name="/onboarding/loading"),
        row("a5", 5, "u5", at("09:01:00", 9), id="e12", name="/onboarding"),
        row("a5", 5, "u5", at("09:02:00", 9), id="e13", name="/access/R1/checkout"),
        row("a6", 6, "u6", at("10:00:00", 9), id="e15", name="/access/R1/checkout", context_traits_branch_link="L1"),
    ],
    "screen_views": [
        row("a2", 2, "u2", at("11:00:00"), id="e4", name="/onboarding"),
        row("a2", 2, None, at("11:00:30"), id="e5", name="/onboarding/pick-genres"),
        row("a2", None, "u2", at("11:02:31"), id="e6", name="/search"),
    ],
    "presses": [
        row("a3", 3, "u3", at("12:00:00"), id="e7", event="onboarding_close"),
        row("a4", 4, "u4", at("13:00:10"), id="e9", event="ArtistOnboarding"),
        row("a5", 5, "u5", at("09:02:30", 9), id="e14", event="buy_ticket", value="AccessCheckout.Pay"),
    ],
    "ticket_purchases": [
        row("a1", 1, "u1", at("18:00:00"), id="b1", resource_type="access", resource_id="R2"),
        row("a1", None, "u1", at("10:33:00.9"), id="b2", resource_type="access", resource_id="R2"),
        row("a2", None, "u2", at("10:54:59"), id="b3", resource_type="access", resource_id="R2"),
        row("a4", 4, "u4", at("13:00:05"), id="b4", resource_type="other"),
        row("a5", 5, "u5", at("09:02:31", 9), id="b5", resource_type="access", resource_id="R1"),
    ],
    "identity_export": [{"id": "x2", "anonymous_id": "a2", "email": "x2@x.org"}],
    "link_creations": [{"link": "L1", "anonymous_id": "a2"}],
}


def write_scenario(spark, folder):
    """Write the tables as ``<folder>/<table>.parquet``."""
    for name, schema in RAW_TABLES.items():
        data = [tuple(r.get(f.name) for f in schema.fields) for r in ROWS[name]]
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
