"""The ranking feed: the top 50 titles in each of 21 gender and age segments."""
