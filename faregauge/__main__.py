import sys

from faregauge.cli import main

sys.exit(main())
