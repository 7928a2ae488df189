"""Request-at-a-time reference implementation of the account rules, used to check the
batch and streaming jobs.  Deliberately plain Python: one request after another."""

from __future__ import annotations

import unicodedata

TRIM = " \t\n\r\x00\x0b"


def fold_text(value: str | None) -> str | None:
    """A name as accounts are compared: without case, accents and trailing spaces."""
    if value is None:
        return None
    decomposed = unicodedata.normalize("NFKD", value.casefold())
    stripped = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return unicodedata.normalize("NFC", stripped).rstrip(" ")


def blank(v):
    return v is None or v.strip(TRIM) in ("", "0")


def cleanse(v):
    if v is None:
        return None
    t = v.strip(TRIM)
    return t.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;").replace('"', "&quot;").replace("'", "&#039;")


def required(req, fields):
    msgs = [f"Field '{f}' is required" for f in fields if blank(req[f])]
    return ", ".join(msgs) if msgs else None


def route(method, action):
    if method == "OPTIONS":
        return "preflight"
    if method == "POST" and action in ("login", "register", "logout", "validate"):
        return action
    if method == "GET" and action in ("check", "users"):
        return action
    if method in ("POST", "GET"):
        return "invalid"
    return "refused"


class Ledger:
    """Accounts as a dict id -> row; ``sequential`` makes registrations visible to
    later logins and session checks."""

    def __init__(self, users, sequential):
        self.users = {u["id"]: dict(u) for u in users}
        self.sequential = sequential
        self.static_ids = set(self.users)
        self.registered_keys = set()
        self.high = max(self.users) if self.users else 0

    def _visible(self, uid):
        return self.sequential or uid in self.static_ids

    def register(self, r):
        miss = required(r, ["username", "password", "full_name"])
        if miss:
            return False, miss, None
        if len(r["password"].encode("utf-8")) < 6:
            return False, "Password must be at least 6 characters", None
        name = cleanse(r["username"])
        if name.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")) == "admin":
            return False, "Cannot register as admin", None
        key = fold_text(name)
        if key in self.registered_keys or any(fold_text(u["username"]) == key for u in self.users.values()):
            return False, "Username already exists", None
        full, email, phone = cleanse(r["full_name"]), cleanse(r["email"]), cleanse(r["phone"])
        if len(name) > 50 or len(full) > 100 or (email and len(email) > 100) or (phone and len(phone) > 20):
            return False, "Registration failed. Please try again.", None
        self.high += 1
        self.registered_keys.add(key)
        self.users[self.high] = {"id": self.high, "username": name, "full_name": full, "role": "member",
                                 "is_active": True, "last_login": None}
        return True, "Registration successful! You can now login.", self.high

    def login(self, r, last_seen):
        miss = required(r, ["username", "password"])
        if miss:
            return False, miss, None, None
        key = fold_text(cleanse(r["username"]))
        cands = [u for u in self.users.values()
                 if self._visible(u["id"]) and u["is_active"] and fold_text(u["username"]) == key]
        if not cands or r["password_ok"] is not True:
            return False, "Invalid username or password", None, None
        u = min(cands, key=lambda x: x["id"])
        prev = last_seen.get(u["id"], u["last_login"])
        last_seen[u["id"]] = r["received_at"]
        return True, "Login successful", u["id"], prev

    def validate(self, r):
        uid, name = r["user_id"], r["username"]
        if uid is None or uid == 0 or name is None or name in ("", "0"):
            return False, "Session invalid", None
        u = self.users.get(uid)
        if u and self._visible(uid) and u["is_active"] and fold_text(u["username"]) == fold_text(name):
            return True, None, uid
        return False, "Session expired", None


def run(parsed_rows, users, sequential):
    """Outcomes per request_id: (route, success, message, user_id, extra)."""
    led = Ledger(users, sequential)
    last_seen = {}
    out = {}
    for r in sorted(parsed_rows, key=lambda x: (x["received_at"], x["request_id"])):
        rt = route(r["method"], r["action"])
        if rt == "register":
            s, m, uid = led.register(r)
            out[r["request_id"]] = (rt, s, m, uid, None)
        elif rt == "login":
            s, m, uid, prev = led.login(r, last_seen)
            out[r["request_id"]] = (rt, s, m, uid, prev)
        elif rt == "validate":
            s, m, uid = led.validate(r)
            out[r["request_id"]] = (rt, s, m, uid, None)
        elif rt == "logout":
            out[r["request_id"]] = (rt, True, "Logged out successfully", None, None)
        elif rt in ("preflight", "check", "users"):
            out[r["request_id"]] = (rt, True, None, None, None)
        else:
            out[r["request_id"]] = (rt, False, "Invalid action" if rt == "invalid" else "Method not allowed", None, None)
    return out, led
