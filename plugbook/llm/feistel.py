"""A keyed, format-preserving permutation implemented with column expressions."""

from __future__ import annotations

from dataclasses import dataclass, field
from hashlib import sha256

from pyspark.sql import Column
from pyspark.sql import functions as F

from plugbook.llm.expressions import let

ROUNDS = 10


@dataclass(frozen=True)
class FeistelCipher:
    """A Feistel network over mixed-radix tuples (Black and Rogaway, 2002).

    The even and odd positions form the two halves. Each round hashes one half with the key using
    SHA-256 to derive offsets, which are added to the other half modulo each radix. The output
    therefore has the same radices, and `inverse` reverses the permutation. This is not a standardised cipher.
    """

    key: str = field(repr=False)
    inverse: bool = False

    def permute(self, values: Column, radices: Column, tweak: Column) -> Column:
        """Encrypt or decrypt an array of `values`, each below its radix. Each `tweak` selects a different permutation."""
        key_digest = F.lit(sha256(self.key.encode()).hexdigest())
        rounds = F.sequence(
            *map(F.lit, (ROUNDS - 1, 0) if self.inverse else (0, ROUNDS - 1))
        )

        def apply_rounds(params: Column) -> Column:
            def apply_round(state: Column, round_idx: Column) -> Column:
                def shift_value(
                    seed: Column, value: Column, position: Column
                ) -> Column:
                    radix = params["radices"][position]
                    offset = F.pmod(F.xxhash64(seed, position), radix)
                    shifted = F.pmod(
                        value - offset if self.inverse else value + offset, radix
                    )
                    return F.when((position + round_idx) % 2 == 0, shifted).otherwise(
                        value
                    )

                unchanged_half = F.filter(
                    state, lambda _, position: (position + round_idx) % 2 == 1
                ).cast("array<string>")
                message = F.concat_ws(
                    "|",
                    key_digest,
                    params["tweak"],
                    round_idx,
                    F.size(state),
                    unchanged_half,
                )
                return let(
                    F.sha2(message, 256),
                    lambda seed: F.transform(
                        state, lambda v, i: shift_value(seed, v, i)
                    ),
                )

            return F.aggregate(rounds, values.cast("array<long>"), apply_round)

        return let(
            F.struct(radices.alias("radices"), tweak.alias("tweak")), apply_rounds
        )
