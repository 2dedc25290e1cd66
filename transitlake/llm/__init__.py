"""Preparing text corpora for language-model training.

Each module holds one operator with a general interface and the job that
applies it to the stored ``documents`` or ``pages`` table: quality rules,
near-duplicate search, benchmark decontamination, secret and license scans,
URL filters, toxicity and language classifiers, token counting and sequence
packing. Operators read only the columns they name, so further columns of the
input never clash with theirs.
"""
