"""A session store in memory, with made-up records, that answers as the remote one does."""

import json
import os
import re


class MemoryStore:
    """A transport over ``(id1, session_id, key, value)`` records; notes its calls in a file if asked to."""

    def __init__(self, records, log=None):
        self.records, self.log = sorted(records), log

    def __call__(self, verb, url, params, timeout):
        if self.log:
            with open(self.log, "a") as f:
                f.write(json.dumps(params) + "\n")
        keys, _, condition = re.fullmatch(r"select (\S+)( where (.*))?", params["query"]).groups()
        found = self.records
        for term in condition.split(" && ") if condition else ():
            key, value = term.split("=", 1)
            hits = {s for _, s, k, v in self.records if (str(s) == value if key == "sessionid" else k == key and f'"{v}"' == value)}
            found = [r for r in found if r[1] in hits]
        found = [r for r in found if r[0] >= int(params["id1"]) and (keys == "*" or r[2] in keys.split(","))][: int(params["size"])]
        fields = [{"id1": i, "id2": i, "group": s, "type": k, "value": v} for i, s, k, v in found]
        return 200, json.dumps({"flags": 1, "results": {"fields": fields}})


class GrowingStore:
    """A store whose records are the JSON lines of a file, which may grow between calls."""

    def __init__(self, path):
        self.path = path

    def add(self, records):
        with open(self.path, "a") as f:
            f.writelines(json.dumps(r) + "\n" for r in records)

    def __call__(self, *call):
        lines = open(self.path).readlines() if os.path.exists(self.path) else []
        return MemoryStore([tuple(json.loads(line)) for line in lines])(*call)
