"""Type codes used in the forum dumps, and scoring model constants."""

# Post types. Other post types do not count towards scores.
QUESTION = 1
ANSWER = 2

# Vote types. Other types, such as favorites, retain their original code.
UPVOTE = 2
DOWNVOTE = 3
UNTYPED_VOTE = -1

# Owner id of system-generated posts.
SYSTEM_USER = -1

# Points added to a contributor's score per open-source project.
POINTS_PER_PROJECT = 100
