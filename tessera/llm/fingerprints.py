"""Document fingerprints by consistent weighted sampling.

A text is the weighted set of its five-word shingles, the weight being how often each
occurs. Each occurrence is dealt to one of ``BINS`` bins by a hash of the shingle and the
occurrence's number, so a shingle has a weight in every bin it enters, and the lesser of two
texts' weights is what they share there. In each bin every shingle draws one sample for its
weight: with r and c from the gamma distribution of shape 2 and b evenly from 0 to 1, all
fixed by the shingle's hash, it takes the step t = floor(ln(weight) / r + b) and the value
c * exp(-r * (t - b + 1)). The least value of a bin is its sample, named by shingle and step.
Two texts have the same sample with the generalised Jaccard similarity of their weights as
probability, so the rate at which samples agree, over the bins that either fills, estimates
it, however uneven the weights are. One draw for each shingle and bin, in place of one for
each shingle and sample, keeps the work linear in the text.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import let, words

BINS = 128
SHINGLE = 5
BELOW_BIN = (1 << 57) - 1


def _shingles(tokens: Column, width: int) -> Column:
    """Hashes of all runs of ``width`` words; a shorter text is one run."""
    return F.when(F.size(tokens) >= width, F.transform(
        F.sequence(F.lit(0), F.size(tokens) - width),
        lambda i: F.xxhash64(*[F.get(tokens, i + k) for k in range(width)]))).when(
        F.size(tokens) > 0, F.array(F.xxhash64(tokens))).otherwise(F.array().cast("array<bigint>"))


def _runs(ordered: Column) -> Column:
    """Where each run of equal values starts in a sorted array."""
    return F.filter(F.transform(ordered, lambda h, i: F.when((i == 0) | (F.get(ordered, i - 1) != h), i)),
                    lambda i: i.isNotNull())


def _run_end(ordered: Column, starts: Column, run: Column) -> Column:
    return F.coalesce(F.get(starts, run + 1), F.size(ordered))


def _dealt(s: Column) -> Column:
    """One key for every occurrence in a sorted array of hashes: the bin in the top seven bits,
    then a hash of shingle and bin.

    The first occurrence keeps the shingle's own hash as its key; later ones are dealt to any bin.
    """
    def key(h: Column, number: Column) -> Column:
        top = F.xxhash64(h, number).bitwiseAND(F.lit(~BELOW_BIN))
        return F.when(top == h.bitwiseAND(F.lit(~BELOW_BIN)), h).otherwise(
            top.bitwiseOR(F.xxhash64(h, top).bitwiseAND(F.lit(BELOW_BIN))))

    return let(_runs(s), lambda at: F.flatten(F.transform(at, lambda i, k: F.transform(
        F.sequence(i, _run_end(s, at, k) - 1),
        lambda j: F.when(j == i, F.get(s, i)).otherwise(key(F.get(s, i), j - i))))))


def _even(bits: Column, shift: int, width: int) -> Column:
    """``width`` bits of a hash as an even draw of an odd number below 2 ** ``width``."""
    return F.shiftrightunsigned(bits, shift).bitwiseAND(F.lit((1 << width) - 1)).bitwiseOR(F.lit(1))


def _sample(key: Column, weight: Column | None = None) -> Column:
    """The draw of a shingle in its bin as one number: bin, value and name, from the top bits down.

    A variable of the gamma distribution of shape 2 is -ln(u * v) for u and v even between 0 and 1.
    Without ``weight`` it is 1, which makes the step 0.
    """
    more = F.xxhash64(key)
    exp_minus_r = _even(key, 38, 19) * _even(key, 19, 19) * F.lit(2.0 ** -38)
    b = key.bitwiseAND(F.lit((1 << 19) - 1)) * F.lit(2.0 ** -19)
    c = F.lit(48 * math.log(2)) - F.ln(_even(more, 40, 24) * _even(more, 16, 24))
    step = F.lit(0) if weight is None else F.floor(b - F.ln(weight) / F.ln(exp_minus_r))
    value = F.least(c * F.pow(exp_minus_r, step + 1.0 - b if weight is not None else 1.0 - b), F.lit(63.0))
    return (key.bitwiseAND(F.lit(~BELOW_BIN)).bitwiseOR(
        F.shiftleft((value * F.lit(2.0 ** 35)).cast("bigint"), 16)).bitwiseOR(
        (more.bitwiseAND(F.lit(65535)) + step).bitwiseAND(F.lit(65535))))


def _weighted_samples(s: Column) -> Column:
    """Draws for a sorted array of hashes, all of shingles that occur more than once."""
    return let(F.sort_array(_dealt(s)), lambda keys: let(_runs(keys), lambda at: F.transform(
        at, lambda i, k: _sample(F.get(keys, i), _run_end(keys, at, k) - i))))


def _samples(hashes: Column) -> Column:
    """A draw for every shingle in every bin that it enters; its weight is how often it does."""
    def split(s: Column) -> Column:
        def alone(h: Column, i: Column) -> Column:
            return ((i == 0) | (F.get(s, i - 1) != h)) & ((i == F.size(s) - 1) | (F.get(s, i + 1) != h))

        return F.concat(F.transform(F.filter(s, alone), lambda h: _sample(h)),
                        let(F.filter(s, lambda h, i: ~alone(h, i)), _weighted_samples))

    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes),
                  F.transform(hashes, lambda h: _sample(h))).otherwise(let(F.sort_array(hashes), split))


def signature(text: Column, width: int = SHINGLE) -> Column:
    """The samples of a text as an array of integers, bin * 65536 + name, one for each filled bin."""
    samples = let(let(words(text), lambda w: _shingles(w, width)), _samples)
    least = let(F.sort_array(samples), lambda s: F.filter(s, lambda v, i: (i == 0) | (
        F.shiftright(F.get(s, i - 1), 57) != F.shiftright(v, 57))))
    return F.transform(least, lambda v: (
        F.shiftrightunsigned(v, 57) * 65536 + v.bitwiseAND(F.lit(65535))).cast("int"))


def signature_text(samples: Column) -> Column:
    """A signature as a string: six hexadecimal digits for each filled bin."""
    return F.array_join(F.transform(samples, lambda v: F.lpad(F.lower(F.hex(v)), 6, "0")), "")


def likeness(one: Column, other: Column) -> Column:
    """Estimated generalised Jaccard similarity of two signatures, 0 to 1; 1 for two empty texts."""
    def bins(samples: Column) -> Column:
        return F.transform(samples, lambda v: F.shiftright(v, 16))

    filled = F.size(F.array_union(bins(one), bins(other)))
    return F.when(filled == 0, 1.0).otherwise(F.size(F.array_intersect(one, other)) / filled)


def with_signatures(docs: DataFrame, width: int = SHINGLE) -> DataFrame:
    """``docs`` with a column signature for text.

    Null, empty and blank texts have an empty signature; equal texts have equal ones. Other
    columns and repeated rows pass through; an existing signature column is replaced.
    """
    return docs.withColumn("signature", signature(F.col("text"), width))
