"""Repairs of made-up conversations against all possible edits."""

import collections
import hashlib
import itertools
import random
import re

import pytest

from meterflow.llm import conversation_repair
from meterflow.llm.conversation_repair import audit_conversations, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, cost int"
COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}


def faults(rows):
    seen, found = set(), []
    for role, text in rows:
        end = text.rstrip(" \t\n\v\f\r")[-1:]
        found.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None)
        seen.add((role, text))
    return found


def cheapest(rows):
    """The best of all edits with up to two insertions, tried one by one."""
    best, own = None, faults(rows)
    for letters in itertools.product("DKR", repeat=len(rows)):
        for extra in range(3):
            for spots in itertools.combinations_with_replacement(range(len(rows) + 1), extra):
                audit = "".join("I" * spots.count(k) + letter for k, letter in enumerate(letters)) + "I" * spots.count(len(rows))
                cost, lines, k = 0, [], 0
                expected = lambda: "assistant" if lines and lines[-1][0] == "u" else "user"
                for letter in audit:
                    cost += COSTS[letter]
                    if letter == "I":
                        lines.append(expected() + ":")
                        continue
                    role, text = rows[k]
                    fault, k = own[k], k + 1
                    if letter == "D":
                        continue
                    if fault in ("blank", "duplicate"):
                        cost = 10**6
                    cost += 5 * (fault == "truncated")
                    lines.append((role if letter == "K" else expected()) + ":" + text)
                if re.fullmatch("(s?(ua)+)?", "".join(line[:1] for line in lines)):
                    best = min(best or (10**9,), (cost, audit, "\n".join(lines)))
    return best


def conversations(count, seed=2):
    r = random.Random(seed)
    for conv in range(count):
        for turn in range(r.randint(1, 6)):
            yield conv, turn * r.choice([1, 1, 2]), r.choice(["system", "user", "user", "assistant", "assistant", "tool"]), r.choice(["a b.", "c!", "d", " ", "", "e?", "f.\n"]), 7


def test_repairs_are_the_cheapest_of_all(spark):
    rows, by = list(conversations(120)), collections.defaultdict(list)
    for conv, turn, role, text, _ in rows:
        by[conv].append((turn, role, text))
    table = spark.createDataFrame(rows, SCHEMA)
    audits = audit_conversations(table)
    lines = collections.defaultdict(list)
    for r in sorted(repaired_turns(table, audits).collect()):
        lines[r.conv_id].append(f"{r.role}:{r.text}")
    found = {r.conv_id: r for r in audits.collect()}
    assert len(found) == len(by)
    for conv, turns in by.items():
        turns.sort()
        plain = [(role, text) for _, role, text in turns]
        cost, audit, text = cheapest(plain)
        r, kinds = found[conv], collections.Counter(faults(plain))
        assert (r.cost, r.audit, r.repaired_sha256) == (cost, audit, hashlib.sha256(text.encode()).hexdigest()), plain
        assert (r.blank, r.duplicate, r.truncated) == (kinds["blank"], kinds["duplicate"], kinds["truncated"])
        assert r.illegal == sum(a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in zip(plain, plain[1:]))
        numbers = {turn for turn, *_ in turns}
        assert r.gaps == max(numbers) - min(numbers) + 1 - len(numbers) and "\n".join(lines[conv]) == text


def test_odd_conversations(spark):
    table = spark.createDataFrame([(1, None, None, None, 1), (1, None, "user", "Hi.", 1), (None, 3, "user", "Hi.", 1), (None, 9, "assistant", "Yes.", 1), (2, 1, "user", "", 1), (2, 1, "user", "", 1)], SCHEMA)
    ids = spark.createDataFrame([(1,), (None,), (2,), (3,), (3,)], "conv_id long")
    found = {r.conv_id: tuple(r)[1:8] for r in audit_conversations(table, ids=ids).collect()}
    assert found == {1: (0, 1, 0, 0, 1, 4, "DD"), None: (5, 0, 0, 0, 0, 0, "KK"), 2: (0, 2, 0, 0, 1, 4, "DD"), 3: (0, 0, 0, 0, 0, 0, "")}
    assert audit_conversations(table.limit(0)).count() == 0 and repaired_turns(table.limit(0), audit_conversations(table.limit(0))).count() == 0


@pytest.mark.parametrize("roles", [["user"], ["user", "assistant"], ["user", "user", "assistant", "system"]])
def test_long_conversations_do_not_depend_on_where_the_tree_starts_anew(monkeypatch, roles):
    def audit(size):
        monkeypatch.setattr(conversation_repair, "TREE_SIZE", size)
        repair = conversation_repair.Repair()
        for k in range(500):
            repair.take(k, roles[k % len(roles)], f"Turn {k}" + "." * (k % 7 > 0), False)
        return repair.result()

    assert audit(20) == audit(10**9) and len(audit(20)[6]) >= 500
