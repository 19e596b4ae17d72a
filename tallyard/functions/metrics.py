"""Shared definitions of views, likes and paid orders that keep metrics consistent across jobs."""

from typing import NamedTuple

IS_VIEW = "action_type = 'view'"
IS_LIKE = "action_type = 'like'"
HAS_USER = "user_id IS NOT NULL"
IS_PAID = "revenue > 0"


class DistinctCount(NamedTuple):
    """A metric that counts a column's distinct non-null IDs over the rows matching a SQL predicate."""

    column: str
    where: str = "true"


USERS = DistinctCount("user_id")
VIEWS = DistinctCount("event_id", IS_VIEW)
LIKES = DistinctCount("event_id", IS_LIKE)
FEED_COUNTS = {"users": USERS, "views": VIEWS, "likes": LIKES}
MESSENGER_COUNTS = {"messages": DistinctCount("message_id"), "senders": USERS}
