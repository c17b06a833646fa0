"""Named session conditions used by the standard jobs.

These are the store queries the team runs every day, written with the
predicate builders instead of query text.
"""

from __future__ import annotations

from metafold.functions.predicates import eq, eq_int, exists, time_range

# Inbound web posts to PHP pages: the aggregate example,
# direction="inbound" && service=80 && action="POST" && extension="php".
INBOUND_PHP_POSTS = (
    eq("direction", "inbound") & eq_int("service", 80) & eq("action", "POST") & eq("extension", "php")
)

# Outbound PHP posts since 2020-01-01 00:00:00 UTC, the development lookup:
# direction="outbound" && service=80 && action="post" && extension="php" &&
# time="2020-jan-01 00:00:00"-u.
OUTBOUND_PHP_POSTS_SINCE_2020 = (
    eq("direction", "outbound")
    & eq_int("service", 80)
    & eq("action", "post")
    & eq("extension", "php")
    & time_range("2020-jan-01 00:00:00")
)

# Endpoint sessions: device.type="endpoint".
ENDPOINT = eq("device.type", "endpoint")

# Endpoint sessions with an action: device.type="endpoint" && action exists.
ENDPOINT_WITH_ACTION = ENDPOINT & exists("action")

# Keys the endpoint activity report folds, in report order.
ENDPOINT_ACTIVITY_KEYS = [
    "sessionid",
    "event.time",
    "alias.host",
    "user.src",
    "directory.src",
    "filename.src",
    "param.src",
    "action",
    "directory.dst",
    "filename.dst",
    "param.dst",
    "checksum.src",
    "checksum.dst",
]

# Sessions from the busiest source address.
BUSIEST_SOURCE = eq("ip.src", "10.20.0.5")

# Web and DNS traffic: service=53 || extension="php".
DNS_OR_PHP = eq_int("service", 53) | eq("extension", "php")

# 2026-mar-10 00:00:00 to 2026-mar-11 00:00:00 UTC, both included.
MARCH_10_2026 = time_range("2026-mar-10 00:00:00", "2026-mar-11 00:00:00")
