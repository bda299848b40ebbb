"""A plain-Python, one-event-at-a-time replay used to check the Spark replay."""

from __future__ import annotations

import re

import pandas as pd

WHOLE = re.compile(r" *[+-]?[0-9]+ *")
ADDRESS = re.compile(r"(0[xX])?[0-9a-fA-F]{40}")


def cmp_addr(a):
    if a is None:
        return None
    low = a.lower()
    return low if low.startswith("0x") else "0x" + low


def replay(events: pd.DataFrame, orders: pd.DataFrame, escrows: pd.DataFrame, order=("ts", "event_id")):
    book = {}
    for o in orders.itertuples():
        book[o.id] = {"status": o.status, "email": o.customer_email, "state": None, "courier": None,
                      "cost": None, "buyer": None}
    for e in escrows.itertuples():
        if e.order_id in book:
            book[e.order_id].update(state=e.state, courier=e.courier, cost=e.cost, buyer=e.buyer)
    evs = events.drop_duplicates("event_id").sort_values(list(order))
    out = {}
    for e in evs.itertuples():
        raw = e.raw_order_id
        raw = None if raw is None or (isinstance(raw, float) and pd.isna(raw)) else raw
        addr = None if e.address is None or (isinstance(e.address, float) and pd.isna(e.address)) else e.address
        oid = None
        if raw is None:
            out[e.event_id] = (None, e.action, "Missing order id.", None, None, None)
            continue
        if WHOLE.fullmatch(raw):
            oid = int(raw.strip())
        if oid is None or oid < 0 or oid >= 2**63 or oid not in book or (e.action == "pickup" and oid == 0):
            out[e.event_id] = (None, e.action, "Invalid order id.", None, None, None)
            continue
        o = book[oid]
        err = None
        bal = 0 if e.payer_balance is None or pd.isna(e.payer_balance) else int(e.payer_balance)
        if e.action == "pay":
            if addr is None:
                err = "Invalid credentials."
            elif o["cost"] is not None and bal < o["cost"]:
                err = "Insufficient funds."
            elif o["state"] != "CREATED":
                err = "Transfer already complete."
            elif cmp_addr(addr) != cmp_addr(o["buyer"]):
                err = "Invalid customer account."
            else:
                o["state"] = "PAID"
        elif e.action == "pickup":
            if o["status"] != "CREATED":
                err = "Invalid order id."
            elif addr is None or addr == "":
                err = "Missing address."
            elif not ADDRESS.fullmatch(addr):
                err = "Invalid address."
            elif o["state"] != "PAID":
                err = "Transfer not complete."
            else:
                o.update(status="PENDING", state="PICKED_UP", courier="0x" + addr[-40:].lower())
        elif e.action == "deliver":
            if e.actor_email != o["email"] or o["status"] != "PENDING":
                err = "Invalid order id."
            elif addr is None:
                err = "Invalid credentials."
            elif cmp_addr(addr) != cmp_addr(o["buyer"]):
                err = "Invalid customer account."
            elif o["state"] == "CREATED":
                err = "Transfer not complete."
            elif o["state"] == "PAID":
                err = "Delivery not complete."
            else:
                o.update(status="COMPLETE", state="COMPLETE")
        out[e.event_id] = (oid, e.action, err, o["status"], o["state"], o["courier"])
    return out, book
