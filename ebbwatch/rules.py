"""Business rules for the churn definition and categorical encoding."""

from dataclasses import dataclass

PLAY_PAGE = "NextSong"
CANCEL_PAGE = "Cancel"
CANCELLED_PAGE = "Cancellation Confirmation"

FREE = "free"
PAID = "paid"

# Maps each subscription change to its (offer page, confirmation page).
PLAN_CHANGES = {
    "upgrade": ("Upgrade", "Submit Upgrade"),
    "downgrade": ("Downgrade", "Submit Downgrade"),
    "cancel": (CANCEL_PAGE, CANCELLED_PAGE),
}


@dataclass(frozen=True)
class ChurnRules:
    """Rules that define churn. ``clean_events`` applies them once for all downstream steps.

    Attributes:
        churn_pages: Pages whose events count as cancellations, subject to ``churn_levels``.
        churn_levels: Subscription levels on which a ``churn_pages`` event counts as churn.
        leaking_pages: Pages excluded from the features to prevent label leakage.
        genders: Known genders, encoded by index. Any other value gets the next index.
        levels: Known subscription levels, encoded the same way.
    """

    churn_pages: tuple[str, ...] = (CANCELLED_PAGE,)
    churn_levels: tuple[str, ...] = (FREE, PAID)
    leaking_pages: tuple[str, ...] = (CANCEL_PAGE, CANCELLED_PAGE)
    genders: tuple[str, ...] = ("F", "M")
    levels: tuple[str, ...] = (FREE, PAID)


DEFAULT_RULES = ChurnRules()
