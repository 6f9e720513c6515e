"""Change messages made up for the tests."""

import json


def message(customer="42", changed="05Jan2026 11:51:02.423", uuid="m-1", record="r-1", record_ts="1767599463",
            created=None, name="profile-update", source="crm", **children):
    """A change message envelope (made up for the tests)."""
    msg = {"createdDateTime": changed, "customerID": customer, "recordUUID": record, "recordTimeStamp": record_ts}
    if created is not None:
        msg["profileCreated"] = created
    msg.update(children)
    meta = {"messageTime": "2026-01-05T11:51:02.496+04:00", "messageUUID": uuid, "messageSource": source,
            "messageName": name, "messageFormat": "json"}
    return json.dumps({"metadata": meta, "message": msg}).encode()


def feed_rows(payloads, partition=0):
    """Topic records around the given payloads, one offset each."""
    import datetime as dt

    return [
        (i, partition, "customer-profile-updates", None, p, dt.datetime(2026, 1, 5, 8, 0, i % 60))
        for i, p in enumerate(payloads)
    ]
