"""Parameters of an analysis run, frozen so a run is reproducible."""

from __future__ import annotations

from dataclasses import dataclass, field

# Event names allowed by the warehouse schema for the raw event type.
EVENT_TYPES = (
    "session_start",
    "view_home",
    "search",
    "view_product",
    "add_to_cart",
    "begin_checkout",
    "purchase",
    "logout",
)

# Device labels allowed by the warehouse schema.
DEVICE_TYPES = ("mobile", "desktop")

# Arm labels allowed by the warehouse schema.
VARIANTS = ("control", "treatment")

# Alias table applied after trimming, lower-casing and replacing spaces:
# raw spelling -> normalised event name.
DEFAULT_ALIASES = {
    "checkout_start": "begin_checkout",
    "checkout_begin": "begin_checkout",
    "addtocart": "add_to_cart",
    "pdp": "pdp_view",
}

DEFAULT_EXPERIMENT_ID = "pdp_redesign_experiment"
DEFAULT_EXPERIMENT_NAME = "pdp_layout_2025"


@dataclass(frozen=True)
class ExperimentSpec:
    """What a mart build and a readout need to know about the experiment.

    ``window_days`` is the outcome window W = [t0, t0 + window_days * 24h) after the
    first exposure t0; ``retention_day`` picks the return window [t0 + k, t0 + k + 1).
    """

    window_days: int = 7
    retention_day: int = 7
    exposure_event: str = "view_product"
    cart_event: str = "add_to_cart"
    checkout_event: str = "begin_checkout"
    purchase_event: str = "purchase"
    default_experiment_id: str = DEFAULT_EXPERIMENT_ID
    control: str = "control"
    treatment: str = "treatment"
    aliases: dict = field(default_factory=lambda: dict(DEFAULT_ALIASES))

    def __hash__(self):
        return hash((self.window_days, self.retention_day, self.exposure_event,
                     self.purchase_event, tuple(sorted(self.aliases.items()))))
