"""Activity buckets from L2 function signatures.

A transaction's bucket comes from its lower-cased whole signature, parameter
names included.  Rules are tried in order and the first match wins.  A
pattern starting with ``~`` matches anywhere in the signature; any other
pattern must be a prefix.  An opening parenthesis is part of the pattern, so
``transfer(`` matches ``transfer(address to, ...)`` but not ``transferFrom``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The bucket rules, in matching order: (bucket, patterns).
ACTIVITY_RULES: list[tuple[str, list[str]]] = [
    ("Bridging", ["~bridge", "depositeth(", "withdraweth(", "sendmessage(", "send(",
                  "transferremote(", "depositforburn(", "receivemessage(", "sendfrom(",
                  "sendtoken("]),
    ("Swapping", ["~swap(", "swap", "execute(bytes commands", "exactinput", "exactoutput",
                  "smartswap", "multicall(", "snwap", "approve(", "permit("]),
    ("NFT", ["~erc721", "~erc1155", "mint", "safemint", "mintcube", "mintwithvoucher",
             "mintwithsignature", "purchase(", "setapproval"]),
    ("DeFi", ["supply(", "borrow(", "repay", "addliquidity", "removeliquidity", "stake(",
              "unstake", "deposit(", "withdraw(", "harvest", "getreward", "claimrewards",
              "redeem", "createlock", "increaseliquidity", "approvedelegation"]),
    ("DAO_and_Campaigns", ["checkin", "attest", "vote(", "register", "participate",
                           "verifyandattest", "setscore", "onchaingm", "dailygm"]),
    ("Transfers", ["transfer("]),
    ("Claims", ["claim(", "claimall"]),
]
UNKNOWN_BUCKET = "Unknown"
FALLBACK_BUCKET = "Unclassified"
ALL_BUCKETS = [b for b, _ in ACTIVITY_RULES] + [UNKNOWN_BUCKET, FALLBACK_BUCKET]


def _matches(sig: Column, pattern: str) -> Column:
    if pattern.startswith("~"):
        return sig.contains(pattern[1:])
    return sig.startswith(pattern)


def activity_bucket(function_name, rules=None) -> Column:
    """Bucket of a signature column: one ordered ``CASE`` chain, no UDF."""
    rules = ACTIVITY_RULES if rules is None else rules
    name = F.col(function_name) if isinstance(function_name, str) else function_name
    sig = F.lower(name)
    expr = F.when(name.isNull() | (name == ""), F.lit(UNKNOWN_BUCKET))
    for bucket, patterns in rules:
        cond = None
        for p in patterns:
            m = _matches(sig, p)
            cond = m if cond is None else (cond | m)
        expr = expr.when(cond, F.lit(bucket))
    return expr.otherwise(F.lit(FALLBACK_BUCKET))


def activity_bucket_sql(function_name: str, rules=None) -> str:
    """The same rule chain as DuckDB SQL, for oracle queries."""
    rules = ACTIVITY_RULES if rules is None else rules
    sig = f"lower({function_name})"
    parts = [f"case when {function_name} is null or {function_name} = '' then '{UNKNOWN_BUCKET}'"]
    for bucket, patterns in rules:
        conds = []
        for p in patterns:
            if p.startswith("~"):
                conds.append(f"contains({sig}, '{p[1:]}')")
            else:
                conds.append(f"starts_with({sig}, '{p}')")
        parts.append(f"when {' or '.join(conds)} then '{bucket}'")
    parts.append(f"else '{FALLBACK_BUCKET}' end")
    return " ".join(parts)
