"""What licenses say: passages of their texts and notices, and which of them make which license."""

from __future__ import annotations

# The phrase without which a passage doesn't count, and the passage as it usually stands in files.
PASSAGES = [
    ("apache license", "Licensed under the Apache License, Version 2.0"),
    ("apache license version 2 0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
     "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("source and binary forms with or without modification are permitted", "Redistribution and use in source and binary forms, "
     "with or without modification, are permitted provided that the following conditions are met: 1. Redistributions of source "
     "code must retain the above copyright notice, this list of conditions and the following disclaimer."),
    ("endorse or promote products derived from this software without specific prior written permission",
     "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
     "derived from this software without specific prior written permission."),
    ("all advertising materials mentioning features or use of this software", "All advertising materials mentioning features or "
     "use of this software must display the following acknowledgement:"),
    ("cc by nc", "Licensed under CC BY-NC 4.0"),
    ("cc by nd", "Licensed under CC BY-ND 4.0"),
    ("cc by sa", "Licensed under CC BY-SA 4.0"),
    ("general public license", "Licensed under the GNU General Public License"),
    ("gnu general public license", "This program is free software; you can redistribute it and/or modify it under the terms of the "
     "GNU General Public License as published by the Free Software Foundation"),
    ("gnu lesser general public license", "This library is free software; you can redistribute it and/or modify it under the terms "
     "of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("gnu affero general public license", "This program is free software: you can redistribute it and/or modify it under the terms "
     "of the GNU Affero General Public License as published by the Free Software Foundation"),
    ("gnu general public license version 2", "GNU General Public License version 2"),
    ("gnu general public license version 3", "GNU General Public License version 3"),
    ("either version 2 of the license", "either version 2 of the License, or (at your option) any later version."),
    ("either version 3 of the license", "either version 3 of the License, or (at your option) any later version."),
    ("any purpose with or without fee is hereby granted", "Permission to use, copy, modify, and/or distribute this software for any "
     "purpose with or without fee is hereby granted"),
    ("this permission notice appear in all copies", "provided that the above copyright notice and this permission notice appear in all copies."),
    ("mit license", "Released under the MIT License"),
    ("permission is hereby granted free of charge", "Permission is hereby granted, free of charge, to any person obtaining a copy of "
     "this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
     "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    ("mozilla public license", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("all rights reserved", "All rights reserved"),
]

# A license, the phrase that starts it, a phrase that must follow, and one that must not ("": none).
LICENSES = [
    ("0bsd", "any purpose with or without fee is hereby granted", "", "this permission notice appear in all copies"),
    ("agpl", "gnu affero general public license", "", ""),
    ("apache", "apache license", "", ""),
    ("apache-2.0", "apache license version 2 0", "", ""),
    ("bsd", "source and binary forms with or without modification are permitted", "", ""),
    ("bsd-2-clause", "source and binary forms with or without modification are permitted", "",
     "endorse or promote products derived from this software without specific prior written permission"),
    ("bsd-3-clause", "source and binary forms with or without modification are permitted",
     "endorse or promote products derived from this software without specific prior written permission",
     "all advertising materials mentioning features or use of this software"),
    ("bsd-4-clause", "source and binary forms with or without modification are permitted",
     "all advertising materials mentioning features or use of this software", ""),
    ("cc-by-nc", "cc by nc", "", ""),
    ("cc-by-nd", "cc by nd", "", ""),
    ("cc-by-sa", "cc by sa", "", ""),
    ("gpl", "general public license", "", ""),
    ("gpl-2", "gnu general public license version 2", "", ""),
    ("gpl-2", "gnu general public license", "either version 2 of the license", ""),
    ("gpl-3", "gnu general public license version 3", "", ""),
    ("gpl-3", "gnu general public license", "either version 3 of the license", ""),
    ("isc", "any purpose with or without fee is hereby granted", "this permission notice appear in all copies", ""),
    ("lgpl", "gnu lesser general public license", "", ""),
    ("mit", "mit license", "", ""),
    ("mit", "permission is hereby granted free of charge", "", ""),
    ("mpl", "mozilla public license", "", ""),
    ("reserved", "all rights reserved", "", ""),
]
REACH = 150  # words after a license's first phrase in which the others are sought
