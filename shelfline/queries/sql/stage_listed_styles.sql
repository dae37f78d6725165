SELECT styleid FROM listed_styles
