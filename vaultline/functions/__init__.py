"""Column functions shared by the operators."""

from vaultline.functions.hashing import attribute_text, canon, hash_diff, hash_key, sha256_hex, text_form
from vaultline.functions.columns import percent, risk_band, round_half_up_1, seconds_between, ts

__all__ = ["attribute_text", "canon", "hash_diff", "hash_key", "sha256_hex", "text_form",
           "percent", "risk_band", "round_half_up_1", "seconds_between", "ts"]
