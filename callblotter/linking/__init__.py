"""Record linkage for crime type spellings, addresses and calls. Entry points are in `jobs`.

Instead of linking every pair in a group, each item is linked only to the group's minimum or to its
predecessor. This yields the same connected components with a linear number of edges.
"""
