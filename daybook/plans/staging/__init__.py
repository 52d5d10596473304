"""Stage the latest state of every issue by full refresh, daily merge or point-in-time query."""
