"""DataFrame-to-DataFrame transformations: the audit rules, profiles and checks.

They store no results. Some run jobs as soon as they are called, to measure a join's side, to
sample range bounds or to keep an intermediate table that is read more than once.
"""
