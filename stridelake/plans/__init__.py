"""Jobs: the lap and activity transforms, the incremental sync, the backfill, the dashboard
and the session clustering, each a chain of operators with its inputs and outputs as arguments."""
