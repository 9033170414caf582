"""DataFrame-to-DataFrame operators that can be chained with `DataFrame.transform`.

They accept three input schemas:

lines
    `path`, `line` and optionally `line_no`, as produced by `sources.landing`.
change records
    `seq`, `changed_at`, `op` and the before and after images as `pre_X` and `post_X`. `seq` orders
    the log and uniquely identifies a change: rows with the same `seq` are duplicates. Unless noted
    otherwise, operators expect records already cleansed by `records.cleanse_table`.
unloads
    A full snapshot of a source table, with a `row_id` that is higher for newer rows.
"""
