"""Row-by-row reference implementations of the order-dependent rules."""

from __future__ import annotations

import json
import re
from datetime import datetime

from tests.support import at, stored

DOMAINS = {
    "applications_id": "application",
    "openings": "opening",
    "screenings": "screening",
}


def _sort_oldest_first(rows: list[dict], undated: str) -> list[dict]:
    return sorted(rows, key=lambda row: (row["created_at"] or at(undated), row["id"]))


def _deduplicate_and_sort(rows: list[dict], key_column: str) -> list[dict]:
    return [row for _, row in sorted({row[key_column]: row for row in rows}.items())]


def _truncate_to_minute(timestamp: datetime | None) -> datetime | None:
    return timestamp and timestamp.replace(second=0, microsecond=0)


def _load_vendors(data_dir: str) -> list[dict]:
    return [
        row for row in stored(data_dir, "master_records") if row["kind"] == "vendor"
    ]


def parse_payload(change: dict) -> dict | None:
    """Parse a change payload with numbers as strings; return None unless it is a JSON object."""
    try:
        record = json.loads(change["payload"] or "", parse_int=str, parse_float=str)
    except ValueError:
        return None
    return record if isinstance(record, dict) else None


def simulate_bookings(data_dir: str) -> list[dict]:
    """Return the outcome of each booking request. New screenings have no ``screening_id`` here."""
    candidate_codes = {
        row["id"]: row["candidate_id"] for row in stored(data_dir, "profiles_database")
    }
    room_airtable_ids = {
        row["id"]: row["airtable_id"] for row in stored(data_dir, "rooms")
    }
    application_ids = {row["id"] for row in stored(data_dir, "applications_id")}
    vendor_ids = {row["id"] for row in _load_vendors(data_dir)}
    bookings, occupied_slots = {}, set()

    def get_booking_key(row: dict) -> tuple:
        return (
            row["application_id"],
            row["candidate_id"],
            _truncate_to_minute(row["scheduled_at"]),
        )

    def get_slot_keys(row: dict) -> set:
        return {
            row["slot_key"],
            (row["room_id"], _truncate_to_minute(row["scheduled_at"])),
        }

    def register_booking(screening: dict) -> None:
        bookings.setdefault(get_booking_key(screening), screening)
        occupied_slots.update(get_slot_keys(screening))

    def process_request(request: dict) -> str:
        if None in request.values() or not request["slot_key"].strip(" "):
            return "MISSING_REQUIRED_BOOKING_REFS"
        if candidate_codes.get(request["candidate_id"]) is None:
            return "CANDIDATE_NOT_FOUND"
        if room_airtable_ids.get(request["room_id"]) is None:
            return "ROOM_NOT_FOUND"
        if get_booking_key(request) in bookings:
            return "DEDUPED"
        if get_slot_keys(request) & occupied_slots:
            return "SLOT_TAKEN"
        if (
            request["application_id"] not in application_ids
            or request["vendor_id"] not in vendor_ids
        ):
            return "FK_VIOLATION"
        register_booking(request)
        return "CREATED"

    for screening in _sort_oldest_first(
        stored(data_dir, "screenings"), undated="0001-01-01"
    ):
        register_booking(screening)
    outcomes = []
    for request in _deduplicate_and_sort(
        stored(data_dir, "booking_requests"), "request_id"
    ):
        outcome = process_request(request)
        screening = (
            bookings[get_booking_key(request)]
            if outcome in ("CREATED", "DEDUPED")
            else {}
        )
        outcomes.append(
            {
                "request_id": request["request_id"],
                "outcome": outcome,
                "screening_id": screening.get("id"),
                "screening_airtable_id": screening.get("airtable_id"),
                "scheduled_at": screening.get("scheduled_at"),
                "created_by": screening.get("request_id"),
                "candidate_unique_id": (
                    candidate_codes[request["candidate_id"]] if screening else None
                ),
                "room_airtable_id": (
                    room_airtable_ids[request["room_id"]] if screening else None
                ),
            }
        )
    return outcomes


def _normalize_phone(phone: str | None) -> str:
    return re.sub("[^0-9]", "", re.sub(r"\.0+\Z", "", phone or ""))


def simulate_vendor_intake(data_dir: str) -> list[dict]:
    """Return the outcome of each vendor submission."""
    opening_ids = {
        row["airtable_id"]: row["id"] for row in stored(data_dir, "openings")
    }
    vendor_ids = {
        row["airtable_id"]: row["id"]
        for row in _load_vendors(data_dir)
        if row["airtable_id"]
    }
    application_keys = {
        (row["profiles_database_id"], row["openings_id"], row["vendor_id"])
        for row in stored(data_dir, "applications_id")
    }
    profiles_by_phone = {}
    for profile in _sort_oldest_first(
        stored(data_dir, "profiles_database"), undated="9999-01-01"
    ):
        profiles_by_phone.setdefault(
            _normalize_phone(profile["candidate_contact"]), profile
        )

    def process_submission(submission: dict) -> tuple:
        phone = _normalize_phone(submission.get("candidate_contact"))
        opening_id = opening_ids.get(submission.get("opening_link"))
        vendor_id = vendor_ids.get(submission.get("vendor_link"))
        if not (phone and opening_id and vendor_id):
            return "INVALID", None, None
        is_new = phone not in profiles_by_phone
        matched_profile = profiles_by_phone.setdefault(
            phone, {"id": None, "vendors_id": vendor_id}
        )
        key = (matched_profile["id"] or f"new {phone}", opening_id, vendor_id)
        if matched_profile["vendors_id"] not in (None, vendor_id):
            return "OTHER_VENDOR", phone, matched_profile["id"]
        if key in application_keys:
            return "DUPLICATE", phone, matched_profile["id"]
        application_keys.add(key)
        return (
            "NEW_PROFILE" if is_new else "NEW_APPLICATION",
            phone,
            matched_profile["id"],
        )

    columns = ("change_id", "outcome", "phone", "stored_profile_id")
    return [
        dict(
            zip(
                columns,
                (change["change_id"], *process_submission(parse_payload(change) or {})),
                strict=True,
            )
        )
        for change in _deduplicate_and_sort(
            stored(data_dir, "sync_changes"), "change_id"
        )
        if change["source_table"] == "submissions"
    ]


class StatusDictionary:
    """In-memory status lookup table that inserts unseen labels one at a time."""

    def __init__(self, folder: str) -> None:
        self.folder = folder
        self.entries = sorted(
            stored(folder, "status_config"), key=lambda entry: entry["id"]
        )

    def entry_for(self, domain: str, status: str | None) -> dict | None:
        """Get or create the entry for a status; return None if the status is blank."""
        label = (status or "").strip(" ")
        if not label:
            return None
        domain_entries = [entry for entry in self.entries if entry["domain"] == domain]
        for entry in domain_entries:
            if entry["label"].strip(" ").lower() == label.lower():
                return entry
        base_code = re.sub("[^a-zA-Z0-9]+", "_", label).upper().strip("_") or "STATUS"
        codes = [
            code[:100]
            for code in (base_code, *(f"{base_code}_{n}" for n in range(1, 1001)))
        ]
        used_codes = {entry["code"] for entry in domain_entries}
        attempt = next(n for n, code in enumerate(codes) if code not in used_codes)
        sort_orders = [
            entry["sort_order"]
            for entry in domain_entries
            if entry["sort_order"] is not None
        ]
        entry = {"id": None, "domain": domain, "code": codes[attempt], "label": label}
        entry |= {
            "is_terminal": False,
            "sort_order": max(sort_orders, default=0) + 1 + attempt,
        }
        self.entries.append(entry)
        return entry

    def migrate(self) -> list[dict]:
        """Return each stored row with its status code after migration."""
        codes_by_id = {entry["id"]: entry["code"] for entry in self.entries}
        rows = []
        for table, domain in DOMAINS.items():
            for row in _sort_oldest_first(
                stored(self.folder, table), undated="9999-01-01"
            ):
                entry, old_id = (
                    self.entry_for(domain, row["status"]),
                    row["status_config_id"],
                )
                rows.append(
                    {
                        "domain": domain,
                        "id": row["id"],
                        "status": row["status"],
                        "status_code": (
                            entry["code"] if entry else codes_by_id.get(old_id)
                        ),
                        "changed": bool(entry)
                        and (old_id is None or entry["id"] != old_id),
                    }
                )
        return rows

    def follow_feed(self) -> list[dict]:
        """Replay the change feed and return the status and code written by each parsable change."""
        rows = []
        for change in _deduplicate_and_sort(
            stored(self.folder, "sync_changes"), "change_id"
        ):
            domain = DOMAINS.get(change["source_table"])
            record = parse_payload(change)
            if domain and record is not None:
                status = record.get("status")
                entry = self.entry_for(domain, status)
                rows.append(
                    {
                        "change_id": change["change_id"],
                        "domain": domain,
                        "status": status.strip(" ") if entry else status,
                        "status_code": entry and entry["code"],
                    }
                )
        return rows
