"""Exact Jaccard similarity self-join on word shingles, based on partitioning the shingle universe.

Implements the method of Deng, Li, Wen and Feng (2015). Similar sets differ in only a few shingles,
so when both are partitioned into the same segments, some segment has fewer than two differences.
The sets are therefore equal, or one deletion apart, in at least one of the segments that either
set selects for probing.

    shingles     converts texts to shingle sets
    signatures   computes size bands, segments, deletions and the lowest-cost sufficient probes
    index        builds the inverted index over all texts and groups candidates into cells
    verify       compares the candidates in each cell exactly
    join         provides the join operators
"""
