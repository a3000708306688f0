"""The map provider's URLs and markers, centralized to make switching providers easy."""

SEARCH_URL = "https://maps.example/maps/search/"
QUESTION_URL = "https://maps.example/local/place/qa/question/"
CONTRIBUTOR_URL = "https://maps.example/maps/contrib/"
REVIEWS_URL = (
    "https://search.example/local/reviews?placeid=%s&q=%s&authuser=0&hl=%s&gl=%s"
)
REVIEW_FEED_URL = "https://maps.example/async/reviewSort?hl=%s&async=feature_id:%s,sort_by:%s,next_page_token:"

# A thread URL consists of the question list URL, this path and the question id.
THREAD_PATH = "/answers/"

# URL markers of user-uploaded photos, and the base URL of their high-resolution versions.
PHOTO_HOST = "usercontent."
GALLERY_PHOTO_PATH = "usercontent.example/p/"
PHOTO_URL = "https://img.example/p/"

# Machine-translated text has the format "<TRANSLATED> translation <ORIGINAL> original".
TRANSLATED = "(Translated by Maps)"
ORIGINAL = "(Original)"

# Delimiters of a page's JSON state. JSON nested inside it may start with the XSSI prefix.
STATE_START = ";window.APP_INITIALIZATION_STATE="
STATE_END = ";window.APP_FLAGS"
XSSI_PREFIX = ")]}'"

# The review feed's ``sort_by`` value for each sort order.
FEED_SORT_ORDERS = {
    "most_relevant": "qualityScore",
    "newest": "newestFirst",
    "highest_rating": "ratingHigh",
    "lowest_rating": "ratingLow",
}

# Page size of the review feed. The last page may have fewer reviews.
REVIEWS_PER_PAGE = 10
